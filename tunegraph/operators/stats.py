"""Sums, counts and moments that are built per task and merged."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def profile_partials(features: Sequence[str]) -> list[Column]:
    """Per-feature sum and non-null count, to be merged across groups before dividing."""
    out = []
    for f in features:
        out.append(F.sum(F.col(f).cast("double")).alias(f"_s_{f}"))
        out.append(F.count(F.col(f)).alias(f"_n_{f}"))
    return out


def merge_partials(features: Sequence[str]) -> list[Column]:
    """Sum the partial sums and counts of ``profile_partials`` in a coarser grouping."""
    out = []
    for f in features:
        out.append(F.sum(f"_s_{f}").alias(f"_s_{f}"))
        out.append(F.sum(f"_n_{f}").alias(f"_n_{f}"))
    return out


def partials_to_means(features: Sequence[str]) -> list[Column]:
    """Average = sum / count; null when the group has no non-null value."""
    return [F.try_divide(F.col(f"_s_{f}"), F.col(f"_n_{f}")).alias(f) for f in features]


# Moments of one column that differ between the sides of a pair.
_PER_COLUMN = ("mean", "spread", "least", "most")


class PairMoments:
    """Mergeable moments of every pair of columns over the rows that have both values.

    Each field is a matrix: its cell (i, j) describes column i where column j isn't null either, and
    ``together`` the product of both columns' deviations. Parts are merged by their means, so that large
    values with little spread lose no digits.
    """

    def __init__(self, columns: int):
        shape = (columns, columns)
        self.n, self.mean, self.spread, self.together = (np.zeros(shape) for _ in range(4))
        self.least, self.most = np.full(shape, np.inf), np.full(shape, -np.inf)

    def add(self, values: np.ndarray) -> None:
        """Take in rows of numbers; NaN stands for null."""
        known = ~np.isnan(values)
        there = known.astype(np.float64)
        centre = np.where(known, values, 0).sum(axis=0) / np.maximum(there.sum(axis=0), 1)
        around = np.where(known, values - centre, 0)
        new = PairMoments(values.shape[1])
        new.n = there.T @ there
        rows = np.maximum(new.n, 1)
        sums = around.T @ there
        new.mean = centre[:, None] + sums / rows
        new.spread = np.maximum((around * around).T @ there - sums * sums / rows, 0)
        new.together = around.T @ around - sums * sums.T / rows
        for j in range(values.shape[1]):
            if known[:, j].any():
                both = values[known[:, j]]
                new.least[:, j], new.most[:, j] = np.fmin.reduce(both, initial=np.inf), np.fmax.reduce(both, initial=-np.inf)
        self._merge(new)

    def _merge(self, new: PairMoments) -> None:
        n = self.n + new.n
        weight, step = self.n * new.n / np.maximum(n, 1), new.mean - self.mean
        self.spread += new.spread + step * step * weight
        self.together += new.together + step * step.T * weight
        self.mean += step * new.n / np.maximum(n, 1)
        self.n, self.least, self.most = n, np.minimum(self.least, new.least), np.maximum(self.most, new.most)


def pairwise_correlation(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of ``columns``, in long form (x, y, r).

    Pairwise complete: each pair uses the rows where both values are non-null; NaN counts as null. r is
    null when fewer than two such rows remain or either side has zero variance there.

    Each task reduces its rows to one matrix of moments, whatever their number; the matrices are then
    merged by pair.
    """
    cols = list(columns)

    first, second = (side.astype(np.int32) for side in np.triu_indices(len(cols)))

    def reduce_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = PairMoments(len(cols))
        for batch in batches:
            if batch.num_rows:
                found.add(np.column_stack([c.to_numpy(zero_copy_only=False).astype(np.float64) for c in batch.columns]))
        yield pa.record_batch([
            first, second, found.n[first, second], found.together[first, second],
            *[getattr(found, f)[pair] for f in _PER_COLUMN for pair in ((first, second), (second, first))],
        ], ["i", "j", "n", "together", *[f"{f}_{side}" for f in _PER_COLUMN for side in "ab"]])

    parts = df.select(*[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(cols)]).mapInArrow(
        reduce_rows, "i int, j int, n double, together double, " + ", ".join(f"{f}_{side} double" for f in _PER_COLUMN for side in "ab"))
    pair = Window.partitionBy("i", "j")
    step_a, step_b = (F.col(f"mean_{side}") - F.sum(F.col("n") * F.col(f"mean_{side}")).over(pair) / F.sum("n").over(pair) for side in "ab")
    stats = parts.where("n > 0").withColumns({"step_a": step_a, "step_b": step_b}).groupBy("i", "j").agg(
        F.sum("n").alias("n"), F.sum(F.col("together") + F.col("n") * F.col("step_a") * F.col("step_b")).alias("together"),
        *[F.sum(F.col(f"spread_{s}") + F.col("n") * F.col(f"step_{s}") * F.col(f"step_{s}")).alias(f"spread_{s}") for s in "ab"],
        # Merged deviations of a constant column can be a little over zero.
        *[(F.min(f"least_{s}") < F.max(f"most_{s}")).alias(f"{s}_varies") for s in "ab"])
    usable = (F.col("n") >= 2) & F.col("a_varies") & F.col("b_varies") & (F.col("spread_a") > 0) & (F.col("spread_b") > 0)
    r = F.when(usable, F.when(F.col("i") == F.col("j"), F.lit(1.0)).otherwise(F.greatest(F.lit(-1.0), F.least(
        F.lit(1.0), F.col("together") / (F.sqrt("spread_a") * F.sqrt("spread_b"))))))
    names = F.array(*[F.lit(c) for c in cols])
    x, y = F.element_at(names, F.col("i") + 1), F.element_at(names, F.col("j") + 1)
    mirrored = F.when(
        F.col("i") == F.col("j"), F.array(F.struct(x.alias("x"), y.alias("y"), r.alias("r")))
    ).otherwise(F.array(
        F.struct(x.alias("x"), y.alias("y"), r.alias("r")),
        F.struct(y.alias("x"), x.alias("y"), r.alias("r")),
    ))
    found = stats.select(F.inline(mirrored))
    # Pairs with no complete row at all still get a (null) cell: 225 rows for 15 columns.
    grid = df.sparkSession.createDataFrame(
        [(a, b) for a in cols for b in cols], "x string, y string")
    return grid.join(found, ["x", "y"], "left").select("x", "y", F.col("r").cast("double").alias("r"))
