"""First-row-wins reduction: the attributes of a key come from its earliest row.

Built on ``min_by`` over a struct of the attributes, which Spark runs as a partial
aggregation before the shuffle: a key held by a third of all rows still sends only
one partial row per map task, and null attributes of the first row are kept
(they are fields of a non-null struct). ``dropDuplicates`` would not do: it keeps
whichever row arrives first, not the earliest by our order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_by_key(df: DataFrame, keys: Sequence[str], values: Sequence[str],
                 order: Column) -> DataFrame:
    """One row per key with ``values`` taken from the row with the least ``order``.

    Rows tied on ``order`` must be copies of each other (the ingest sequence
    guarantees this), so the choice is unique.
    """
    first = F.min_by(F.struct(*[F.col(v) for v in values]), order).alias("_first")
    return df.groupBy(*keys).agg(first).select(*keys, *[F.col(f"_first.{v}").alias(v) for v in values])
