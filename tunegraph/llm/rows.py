"""Carry a table's own columns through an operator, whatever their names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW = "row"


def packed(docs: DataFrame, **columns: Column | str) -> DataFrame:
    """The whole row as one struct, beside the columns that an operator works with."""
    return docs.select(F.struct("*").alias(ROW), *[
        (F.col(c) if isinstance(c, str) else c).alias(name) for name, c in columns.items()])


def unpacked(rows: DataFrame, columns: list[str], **changed: Column) -> DataFrame:
    """The packed columns again, with new values for those in `changed`."""
    return rows.select(*[changed.get(c, F.col(ROW).getField(c)).alias(c) for c in columns],
                       *[value.alias(c) for c, value in changed.items() if c not in columns])
