"""DuckDB SQL for the cleaned inputs, as common table expressions that the other statements build on."""


def trim_sql(text: str) -> str:
    """Return SQL that strips leading and trailing characters up to U+0020."""
    return rf"regexp_replace({text}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def parse_finite_number_sql(text: str) -> str:
    """Return SQL that parses a decimal string as a finite double, or yields null if invalid."""
    matches_format = (
        rf"regexp_full_match({text}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')"
    )
    return f"CASE WHEN {matches_format} AND isfinite(try_cast({text} AS DOUBLE)) THEN try_cast({text} AS DOUBLE) END"


def parse_timestamp_sql(text: str) -> str:
    """Return SQL that parses a yyyy-MM-dd HH:mm:ss string as a timestamp, or yields null if invalid."""
    matches_format = rf"regexp_full_match({text}, '\d\d\d\d-\d\d-\d\d \d\d:\d\d:[0-5]\d') AND {text} >= '0001'"
    return (
        f"CASE WHEN {matches_format} THEN try_strptime({text}, '%Y-%m-%d %H:%M:%S') END"
    )


def link_targets_sql(body: str) -> str:
    """Return SQL that extracts the list of trimmed, non-empty link targets from a page body."""
    raw_targets = (
        rf"regexp_extract_all({body}, '\[\[([^\n\r\x85\x{{2028}}\x{{2029}}]*?)\]\]', 1)"
    )
    return f"list_filter([{trim_sql('target')} FOR target IN {raw_targets}], lambda target: target != '')"


def _xml_text_sql(element: str) -> str:
    raw_text = (
        f"regexp_extract(line, '<{element}( [^>]*)?/>|<{element}( [^>]*)?>([^<]*)', 3)"
    )
    return f"""coalesce(array_to_string([
        CASE WHEN piece[:3] = '&#x' THEN chr(('0' || piece[3:-2])::INT)
             WHEN piece[:2] = '&#' THEN chr(piece[3:-2]::INT)
             ELSE coalesce(MAP(['&amp;', '&lt;', '&gt;', '&quot;', '&apos;'],
                               ['&', '<', '>', '"', ''''])[piece], piece) END
        FOR piece IN regexp_extract_all({raw_text}, '&[^;]*;|[^&]+')], ''), '')"""


# DuckDB has no XML parser. This covers dumps of plain elements, attributes and entities; comments,
# CDATA sections and markup inside a title or text are left to the parser's own tests.
DUMP_PAGES = rf"""
checked AS (
    SELECT line_id, line,
           regexp_full_match(line,
               '([^<&]|&(amp|lt|gt|quot|apos|#\d+|#x[0-9a-fA-F]+);|</\w+>|<\w+( [\w:]+="[^<&"]*")* ?/?>)*')
           AND NOT contains(line, ']]>')
           AND list_reduce(
               regexp_extract_all(regexp_replace(line, '<[^<>]*/>', '', 'g'), '<(/?\w+)', 1),
               lambda stack, tag: CASE WHEN tag[1] != '/' THEN stack || '/' || tag
                                       WHEN ends_with(stack, tag) THEN stack[:-length(tag) - 1]
                                       ELSE '!' END,
               '.') = '.' AS well_formed
    FROM wiki_lines
),
decoded AS (
    SELECT line_id, line, well_formed,
           if(well_formed, {trim_sql(_xml_text_sql("title"))}, NULL) AS title,
           if(well_formed, {_xml_text_sql("text")}, NULL) AS body
    FROM checked
),
classified AS (
    SELECT line_id, title, body,
           CASE WHEN NOT well_formed THEN 'malformed' WHEN title = '' THEN 'no_title'
                WHEN NOT regexp_matches(line, '<text[ />]') THEN 'no_text' ELSE 'ok' END AS status
    FROM decoded
),
page_lines AS (
    SELECT line_id, title, body, {link_targets_sql("body")} AS targets FROM classified WHERE status = 'ok'
)"""

DUMP_LINKS = f"{DUMP_PAGES}, links AS (SELECT title AS src, unnest(targets) AS dst FROM page_lines)"

EXPORTED_LINKS = f"""
links AS (
    FROM (SELECT {trim_sql("src")} AS src, {trim_sql("dst")} AS dst FROM link_pairs)
    WHERE src != '' AND dst != ''
)"""

LATEST_EDITS = f"""
latest_edits AS (
    SELECT page, edit_id, edited_at, deleted,
           if(deleted OR body IS NULL, [], {link_targets_sql("body")}) AS targets
    FROM (SELECT {trim_sql("title")} AS page, * FROM wiki_edits)
    WHERE page != ''
    QUALIFY row_number() OVER (PARTITION BY page ORDER BY edited_at DESC, edit_id DESC) = 1
)"""

UPDATED_INCIDENTS = """
deciding AS (
    FROM incident_updates
    QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY changed_at DESC, update_id DESC) = 1
),
updated AS (
    SELECT *, NULL::BIGINT AS last_update_id FROM incidents ANTI JOIN deciding USING (incident_id)
    UNION ALL BY NAME
    SELECT * EXCLUDE (update_id, changed_at, deleted), update_id AS last_update_id
    FROM deciding WHERE NOT deleted
)"""

POINTS = f"""
points AS (
    FROM (SELECT incident_id, category, day_of_week, {parse_timestamp_sql("occurred")} AS occurred,
                 {parse_finite_number_sql("x")} AS x, {parse_finite_number_sql("y")} AS y
          FROM incidents)
    WHERE x IS NOT NULL AND y IS NOT NULL
)"""
