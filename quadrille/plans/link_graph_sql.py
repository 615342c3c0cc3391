"""DuckDB SQL equivalents of the page and link graph reports."""

from quadrille.plans.inputs_sql import (
    DUMP_LINKS,
    DUMP_PAGES,
    EXPORTED_LINKS,
    LATEST_EDITS,
    trim_sql,
)

LOADED_PAGES = f"""
WITH {DUMP_PAGES}
SELECT line_id, status, if(status = 'ok', title, NULL) AS title, if(status = 'ok', body, NULL) AS body
FROM classified
"""

NUMBERED_LINKS = f"""
WITH {DUMP_PAGES}
SELECT line_id, generate_subscripts(targets, 1)::INT AS link_no, title AS src, unnest(targets) AS dst
FROM page_lines
"""

LINKS_AFTER_EDITS = f"""{DUMP_LINKS}, {LATEST_EDITS},
edited_links AS (
    SELECT src, dst, 'dump' AS origin FROM links ANTI JOIN latest_edits ON page = src
    UNION ALL
    SELECT page, unnest(targets), 'edit' FROM latest_edits
)"""

EDITED_LINKS = f"WITH {LINKS_AFTER_EDITS} SELECT src, dst, count(*) AS n_links, origin FROM edited_links GROUP BY ALL"

COMPACTED_LINKS = f"""
WITH {LINKS_AFTER_EDITS}
SELECT coalesce(src, page) AS src, coalesce(dst, '') AS dst, count(dst) AS n_links, edit_id, edited_at
FROM edited_links FULL JOIN latest_edits ON page = src GROUP BY ALL
"""

UNLINKED_PAGES = f"""
WITH {DUMP_LINKS},
titles AS (
    SELECT title AS page, count(*) AS n_lines,
           title IN (SELECT src FROM links WHERE src != dst) AS links_out,
           title IN (SELECT dst FROM links WHERE src != dst) AS linked_to
    FROM page_lines GROUP BY title
)
SELECT page, if(links_out, 'orphan', if(linked_to, 'dead_end', 'isolated')) AS kind, n_lines
FROM titles WHERE NOT links_out OR NOT linked_to
"""

TRIMMED_NAMES = (
    f"SELECT {trim_sql('src')} AS src, {trim_sql('dst')} AS dst FROM link_pairs"
)

ALL_PAGES = (
    f"WITH {EXPORTED_LINKS} SELECT src AS page FROM links UNION SELECT dst FROM links"
)

OUT_DEGREES = f"WITH {EXPORTED_LINKS} SELECT src AS page, count(*) AS out_degree FROM links GROUP BY src"

ADJACENCY_LISTS = f"""
WITH {EXPORTED_LINKS}
SELECT src AS page, (sum(count(*)) OVER (PARTITION BY src))::BIGINT AS out_degree, dst, count(*) AS n_links
FROM links GROUP BY src, dst
"""

PAGE_DEGREES = f"""
WITH {EXPORTED_LINKS},
leaving AS (
    SELECT src AS page, count(*) AS n, count(DISTINCT dst) AS ends, count(*) FILTER (src = dst) AS loops
    FROM links GROUP BY src
),
reaching AS (SELECT dst AS page, count(*) AS n, count(DISTINCT src) AS ends FROM links GROUP BY dst)
SELECT page, coalesce(leaving.n, 0) AS out_degree, coalesce(reaching.n, 0) AS in_degree,
       coalesce(leaving.ends, 0) AS n_targets, coalesce(reaching.ends, 0) AS n_sources,
       coalesce(loops, 0) AS self_links
FROM leaving FULL JOIN reaching USING (page)
"""
