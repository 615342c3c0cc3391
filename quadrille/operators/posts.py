"""Patrol posts used as fixed or initial cluster centres."""

from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrille.frames import create_struct_array
from quadrille.functions.geometry import CENTRES_AS_COLUMNS, Position


class Posts(NamedTuple):
    """Post ids in ascending order, and their positions. The i-th post is the centre of cluster i."""

    ids: list[int]
    centres: list[Position]

    @classmethod
    def from_table(cls, posts: DataFrame) -> Self:
        """Collect ``post_id, x, y``. Like the centres of any single clustering, the posts must fit in driver memory."""
        rows = sorted(posts.select("post_id", "x", "y").collect())
        if not rows:
            raise ValueError("there must be at least one post")
        return cls([row.post_id for row in rows], [(row.x, row.y) for row in rows])

    def identify(self, df: DataFrame) -> DataFrame:
        """Replace the ``cluster`` column with the corresponding ``post_id``."""
        if len(self.ids) > CENTRES_AS_COLUMNS:
            ids = create_struct_array(df.sparkSession, zip(self.ids), "id bigint")["id"]
        else:
            ids = F.expr(f"array({', '.join(f'{post_id}L' for post_id in self.ids)})")
        return df.withColumn(
            "cluster", F.element_at(ids, F.col("cluster"))
        ).withColumnRenamed("cluster", "post_id")
