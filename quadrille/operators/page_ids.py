"""Encode page names as 64-bit ids, which roughly halves the cost of every later pass over the links."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadrille.operators.joins import join_lookup
from quadrille.scratch import Staged

# Null join keys never match, so a null page name gets a fixed sentinel id.
_NULL_NUMBER = -1


class IndexedLinks(NamedTuple):
    """Links encoded as page ids, with a page lookup table of ``id, page, out_degree, in_degree``."""

    links: DataFrame
    pages: Staged

    def with_names(self, rows: DataFrame) -> DataFrame:
        """Map the ids in the ``page`` column back to page names."""
        names = self.pages.join_side().select("id", "page")
        return (
            rows.withColumnRenamed("page", "id").join(names, "id").select(rows.columns)
        )


def fingerprint(column: str) -> Column:
    """Hash a page name column. The hash serves as the page id unless there is a collision."""
    return F.xxhash64(column)


def assign_page_ids(links: DataFrame) -> IndexedLinks:
    """Assign a unique id to every page.

    Ids are hashes of the page names, which avoids a join. If a hash collision is detected, as is expected
    with a few billion pages or more, surrogate ids are generated and joined to the links instead.
    """
    endpoints = links.selectExpr("posexplode(array(src, dst)) AS (side, page)")
    degrees = endpoints.groupBy("page").agg(
        F.expr("count_if(side = 0) AS out_degree"),
        F.expr("count_if(side = 1) AS in_degree"),
    )
    pages = Staged(degrees.withColumn("id", fingerprint("page")))
    if pages.frame.select("id").distinct().count() == pages.rows:
        return IndexedLinks(
            links.select(
                *(fingerprint(column).alias(column) for column in ("src", "dst"))
            ),
            pages,
        )

    # Materialise the ids before use, so that a task retry cannot assign different ones.
    surrogate_id = F.expr(
        f"if(page IS NULL, {_NULL_NUMBER}, monotonically_increasing_id())"
    )
    pages = Staged(pages.frame.withColumn("id", surrogate_id))
    for join_key, other_col in [("src", "dst"), ("dst", "src")]:
        joined = join_lookup(
            links, pages.select(f"page AS {join_key}", "id"), [join_key], "left"
        )
        links = Staged(
            joined.selectExpr(other_col, f"nvl(id, {_NULL_NUMBER}) AS {join_key}")
        ).frame
    return IndexedLinks(links, pages)
