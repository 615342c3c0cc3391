"""DuckDB SQL equivalents of the PageRank reports, with the iterations unrolled."""

from quadrille.plans.inputs_sql import DUMP_LINKS, DUMP_PAGES, EXPORTED_LINKS, trim_sql
from quadrille.plans.link_graph_sql import LINKS_AFTER_EDITS


def _pagerank_iterations_sql(
    iterations: int,
    prefix: str = "r",
    links: str = "links",
    base: str = "0.15",
    damping: str = "0.85",
    start: str = "",
) -> str:
    """Build rank CTEs ``<prefix>0`` to ``<prefix><iterations>``. In ``base``, ``previous`` refers to the prior CTE."""
    ctes = [f"""{prefix}0 AS (
            SELECT page, out_degree, ({start or base})::DOUBLE AS page_rank
            FROM (SELECT page, sum(leaves)::BIGINT AS out_degree
                  FROM (SELECT src AS page, 1 AS leaves FROM {links} UNION ALL SELECT dst, 0 FROM {links})
                  GROUP BY page) AS ends)"""]
    for i in range(iterations):
        previous_cte = f"{prefix}{i}"
        ctes.append(
            f"""{prefix}{i + 1} AS MATERIALIZED (
                SELECT page, out_degree, coalesce(received, 0) AS inbound,
                       {base.replace("previous", previous_cte)} + {damping} * coalesce(received, 0) AS page_rank
                FROM {prefix}0 LEFT JOIN (
                    SELECT dst, sum(page_rank / out_degree) AS received
                    FROM {links} JOIN {previous_cte} ON page = src GROUP BY dst) ON dst = page)"""
        )
    return ",\n".join(ctes)


def _rank_position_sql(partition_clause: str = "") -> str:
    return f"(row_number() OVER ({partition_clause} ORDER BY round(page_rank, 9) DESC, page))::INT AS place"


def _normalize_title_sql(title: str) -> str:
    cleaned = trim_sql(f"replace(regexp_extract({title}, '^[^|#]*'), '_', ' ')")
    return f"if(regexp_matches({cleaned}, '^[a-z]'), upper({cleaned}[1]) || {cleaned}[2:], {cleaned})"


_DUMP = f"WITH {DUMP_LINKS}, {_pagerank_iterations_sql(3)}"
_EXPORT = f"WITH {EXPORTED_LINKS}, {_pagerank_iterations_sql(3)}"

DUMP_RANKING = f"{_DUMP} SELECT page_rank, page FROM r3 ORDER BY page_rank DESC, page"

TOP_PAGES = f"{_DUMP} SELECT {_rank_position_sql()}, page, page_rank FROM r3 QUALIFY place <= 100"

MISSING_PAGES_BY_RANK = f"""{_DUMP}
SELECT page, page_rank, count(DISTINCT src) AS n_sources
FROM r3 JOIN links ON dst = page
WHERE NOT regexp_matches(page, '[|#]') AND page NOT IN (SELECT title FROM page_lines)
GROUP BY ALL
"""

RESOLVED_RANKS = f"""
WITH {DUMP_PAGES},
meant AS (
    FROM (SELECT line_id, lower(body[:9]) = '#redirect' AS redirect, {_normalize_title_sql("title")} AS src,
                 list_filter([{_normalize_title_sql("name")} FOR name IN targets], lambda name: name != '') AS names
          FROM page_lines)
    WHERE src != '' AND len(names) > 0
),
redirects AS (SELECT src AS typed, arg_min(names[1], line_id) AS forward FROM meant WHERE redirect GROUP BY src),
links AS (
    SELECT src, coalesce(forward, typed) AS dst
    FROM (SELECT src, unnest(names) AS typed FROM meant WHERE NOT redirect) LEFT JOIN redirects USING (typed)
), {_pagerank_iterations_sql(3)}
SELECT page, page_rank FROM r3
"""

STARTING_STATE = f"""
WITH {DUMP_LINKS}
SELECT src AS page, 0.15::DOUBLE AS page_rank, count(*) AS out_degree,
       string_agg(dst, '####' ORDER BY dst) AS out_links
FROM links GROUP BY src
"""

_OLD_RANK = "coalesce((SELECT page_rank FROM r3 WHERE r3.page = ends.page), 0.15)"

REFRESHED_RANKS = f"""
WITH {LINKS_AFTER_EDITS}, {_pagerank_iterations_sql(3)}, {_pagerank_iterations_sql(3, "s", "edited_links", start=_OLD_RANK)}
SELECT page, r3.page_rank AS old_rank, s3.page_rank AS new_rank FROM r3 FULL JOIN s3 USING (page)
"""

RANKS = f"{_EXPORT} SELECT page, page_rank FROM r3"

SORTED_RANKS = f"{_EXPORT} SELECT page_rank, page FROM r3 ORDER BY page_rank DESC, page"

SAVED_STATE = f"{_EXPORT} SELECT page, page_rank, out_degree FROM r3"

STEPPED_STATE = f"{_EXPORT} SELECT page, inbound, page_rank, out_degree FROM r1"

RESUMED_RANKS = f"{_EXPORT} SELECT page, page_rank, 2 AS resumed_after FROM r3"

SAVED_RANKS = f"{_EXPORT} SELECT page_rank, page FROM r1"

SAVED_CONTRIBUTIONS = f"""{_EXPORT}
SELECT src, dst, sum(page_rank / out_degree) AS contribution FROM links JOIN r1 ON page = src GROUP BY ALL
"""

FIRST_INBOUND = f"{_EXPORT} SELECT page, out_degree, inbound FROM r1"

FIRST_INBOUND_OF_TARGETS = (
    f"{_EXPORT} SELECT page, inbound FROM r1 SEMI JOIN links ON dst = page"
)

RANKS_AFTER_ONE_ITERATION = f"{_EXPORT} SELECT page, page_rank FROM r1"

ITERATION_TRACE = f"WITH {EXPORTED_LINKS}, {_pagerank_iterations_sql(10)}" + " UNION ALL ".join(
    f"""
    SELECT {i + 1} AS round_no, sum(a.page_rank) AS total_rank,
           sum(if(a.out_degree = 0, a.page_rank, 0)) AS dead_end_rank,
           sum(abs(a.page_rank - b.page_rank)) AS total_change,
           max(abs(a.page_rank - b.page_rank)) AS max_change
    FROM r{i + 1} AS a JOIN r{i} AS b USING (page) HAVING count(*) > 0"""
    for i in range(10)
)

_REFILL = "(SELECT (0.15 + 0.85 * sum(if(out_degree = 0, page_rank, 0))) / count(*) FROM previous)"

NORMALIZED_RANKS = f"""
WITH {EXPORTED_LINKS}, {_pagerank_iterations_sql(10, base=_REFILL, start="1 / count(*) OVER ()")}
SELECT page, page_rank FROM r10
"""

TOPIC_RANKS = f"WITH {EXPORTED_LINKS}" + " UNION ALL ".join(
    f"""(WITH {_pagerank_iterations_sql(3, base=f"if(starts_with(page, '{topic}'), 0.15, 0)")}
         SELECT '{topic}' AS topic, page, page_rank FROM r3 WHERE page_rank > 0)"""
    for topic in ("Category:", "Portal:", "Help:")
)

DAMPING_SWEEP = f"WITH {EXPORTED_LINKS}" + " UNION ALL ".join(
    f"""(WITH {_pagerank_iterations_sql(3, base=f"(1 - {percent} / 100)", damping=f"({percent} / 100)")}
         SELECT {percent} AS damping_pct, {_rank_position_sql()}, page, page_rank FROM r3 QUALIFY place <= 100)"""
    for percent in (50, 70, 85, 95)
)

TOP_CONTRIBUTORS = f"""{_EXPORT},
flows AS (
    SELECT dst, src, 0.85 * page_rank * count(*) / out_degree AS contribution
    FROM links JOIN r2 ON page = src GROUP BY dst, src, page_rank, out_degree
)
SELECT page, (row_number() OVER (PARTITION BY page ORDER BY round(contribution, 9) DESC, src))::INT AS place,
       src, contribution, contribution / page_rank AS share
FROM flows JOIN r3 ON page = dst
QUALIFY place <= 3
"""

NAMESPACE_LEADERS = f"""{_EXPORT},
spaced AS (
    SELECT *, coalesce(nullif(regexp_extract(page, '^(Category|Template|File|Portal|Help):', 1), ''), 'Main')
              AS namespace
    FROM r3
)
SELECT namespace, {_rank_position_sql("PARTITION BY namespace")}, page, page_rank,
       page_rank / sum(page_rank) OVER (PARTITION BY namespace) AS share
FROM spaced QUALIFY place <= 10
"""
