"""Bounded-memory estimates for very large inputs: distinct counts, quantiles, heavy hitters."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunegraph.functions.casts import text_to_double

# The partition summary below runs in Python workers, which need not have this
# package installed: functions of this module travel with the task by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Relative standard deviation of the HyperLogLog++ distinct-count sketch.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error is at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_country_distinct_tracks(rows: DataFrame) -> DataFrame:
    """Estimated distinct tracks per market from one HyperLogLog++ sketch per market."""
    return rows.groupBy("country_code").agg(
        F.approx_count_distinct("track_id", rsd=DISTINCT_RSD).cast("double").alias("est_tracks"))


def approx_feature_quantiles(rows: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of energy and tempo per market."""
    typed = rows.select("country_code", text_to_double("energy").alias("energy"),
                        text_to_double("tempo").alias("tempo"))
    q = F.array(F.lit(0.5), F.lit(0.9))
    agg = typed.groupBy("country_code").agg(
        F.percentile_approx("energy", q, QUANTILE_ACCURACY).alias("e"),
        F.percentile_approx("tempo", q, QUANTILE_ACCURACY).alias("t"),
    )
    return agg.select(
        "country_code",
        F.get("e", 0).alias("energy_p50"), F.get("e", 1).alias("energy_p90"),
        F.get("t", 0).alias("tempo_p50"), F.get("t", 1).alias("tempo_p90"),
    )


def _misra_gries(batches: Iterator[pd.DataFrame], counters: int) -> Iterator[pd.DataFrame]:
    """Frequent-items summary of one partition with at most ``counters`` counters.

    Every estimate undercounts by at most (rows of the partition) / (counters + 1).
    The partition's row count is emitted as a row with a null key.
    """
    summary = pd.Series(dtype="int64")
    seen = 0
    for pdf in batches:
        seen += len(pdf)
        summary = summary.add(pdf["key"].value_counts(dropna=True), fill_value=0)
        if len(summary) > counters:
            cut = summary.nlargest(counters + 1).iloc[-1]
            summary = summary - cut
            summary = summary[summary > 0]
    out = pd.DataFrame({"key": summary.index.astype(object), "est": summary.values.astype("int64")})
    yield pd.concat([out, pd.DataFrame({"key": [None], "est": [seen]})], ignore_index=True)


def approx_top_tracks(rows: DataFrame, min_share: float = 0.005, error: float = 0.001) -> DataFrame:
    """Tracks holding at least ``min_share`` of all rows, with row-count estimates.

    One pass: each partition keeps a Misra-Gries summary of at most 1/error counters
    (bounded memory however skewed), the summaries are merged per track by a
    shuffle of at most 1/error rows per partition. Estimates undercount by at most
    error x total rows, so keeping tracks with est >= (min_share - error) x total
    returns every track at or above ``min_share`` and none below that bound.

    The total stays in the same plan as a one-row broadcast: both branches read
    the one merge exchange, so the input is scanned and summarized once.
    """
    counters = int(round(1 / error))
    keyed = rows.select(F.col("track_id").alias("key"))
    summaries = keyed.mapInPandas(
        lambda it: _misra_gries(it, counters), schema="key string, est long")
    merged = summaries.groupBy("key").agg(F.sum("est").alias("est"))
    # Neither branch filters on the key below the merge, so both plan the same
    # exchange and it is reused; the count row (null key) is dropped after the join.
    total = merged.agg(F.sum(F.when(F.col("key").isNull(), F.col("est"))).alias("total"))
    frequent = F.when(F.col("key").isNull(), F.lit(False)).otherwise(
        F.col("est") >= F.lit(min_share - error) * F.col("total"))
    return merged.crossJoin(F.broadcast(total)).filter(frequent).select(
        F.col("key").alias("track_id"), F.col("est").cast("double").alias("est_rows"))
