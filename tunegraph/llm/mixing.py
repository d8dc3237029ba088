"""Mix documents so that each source fills a target number of words.

A source's target may be more or less than it holds. Whole copies of all its documents come first;
what is left is drawn by Pareto order sampling with unequal odds: a document's odds grow with the square
root of its length, since long texts hold more connected language and short ones must stay in the mix.
Documents whose odds reach certainty get a whole copy. The others are ranked by random odds divided by
the odds of inclusion, and the lowest ranks are taken until the words suffice. The random numbers are
hashes of the ids, so reruns agree.

No source is sorted as a whole. Ranks fall into `RANK_BUCKETS` buckets whose sizes are summed first,
and only the bucket in which the target is reached is sorted. What comes out is a few numbers per
source, which settle the copies of every document where it lies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunegraph.session import stored

WORDS = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
SHARE_PERCENT = 150
MOST_COPIES = 2
RANK_BUCKETS = 1 << 16
LENGTH_POWER = 0.5


def word_count(text: Column | str) -> Column:
    """Number of words between white space; null counts as none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share_percent: int = SHARE_PERCENT,
                   most_copies: int = MOST_COPIES) -> DataFrame:
    """(source, source_size, target) from (source, size) rows.

    The sources in code-point order, null last, get the weights in turn. Together they fill
    `share_percent` of all words in proportion to their weights, but none over `most_copies` times its
    own size; what that leaves goes to the others by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    capped = totals.select("*", weight.cast("double").alias("weight"), (most_copies * F.col("source_size")).alias("cap"))
    # From the source that is full first: the level (words per weight) if all before it are full.
    by_fill = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    full_before = F.sum("cap").over(by_fill) - F.col("cap")
    weight_left = F.sum("weight").over(everything) - F.sum("weight").over(by_fill) + F.col("weight")
    words = F.sum("source_size").over(everything) * share_percent / 100
    levels = capped.select("*", F.row_number().over(by_fill).alias("turn"), ((words - full_before) / weight_left).alias("level"))
    reached = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.struct("turn", "level"))
    level = F.min(reached).over(everything)["level"]
    return levels.select("source", "source_size", F.coalesce(
        F.least(F.col("cap").cast("double"), level * F.col("weight")), F.col("cap")).alias("target"))


def _length_weight(size: Column | str) -> Column:
    """What the odds of inclusion are in proportion to. Lengths count in steps of doubled length, so that a source has few weights."""
    return F.pow(F.lit(2.0), (F.length(F.bin(size)) - 1) * LENGTH_POWER)


def _inclusion_scales(classes: DataFrame, targets: DataFrame) -> DataFrame:
    """(source_key, scale, certain): a document is drawn with probability scale * weight; if that is 1 or more it is certain.

    The scale makes the expected words of a source fill its `rest`. It is the largest of those that result if the
    heaviest classes, none to all but one, are certain. `certain` counts the words of certain documents.
    """
    source = Window.partitionBy("source_key")
    heaviest = source.orderBy(F.col("weight").desc())
    lighter = heaviest.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return (classes.where("size > 0").withColumn("source_key", F.struct("source"))
            .join(targets.where("rest > 0").select("source_key", "rest"), "source_key")
            .withColumn("scale", (F.col("rest") - F.sum("size").over(heaviest) + F.col("size"))
                        / F.sum(F.col("size") * F.col("weight")).over(lighter))
            .withColumn("scale", F.max("scale").over(source))
            .groupBy("source_key", "scale")
            .agg(F.sum(F.when(F.col("scale") * F.col("weight") >= 1, F.col("size")).otherwise(0)).alias("certain")))


def _ranked(rows: DataFrame, seed: int) -> DataFrame:
    """Add each document's probability, its random odds over its odds of inclusion, and the bucket of that rank."""
    u = (F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(1 << 52)) + 0.5) / (1 << 52)
    p = F.col("probability")
    return (rows.withColumn("probability", F.col("scale") * _length_weight("size"))
            .withColumn("rank", F.when(p < 1, u * (1 - p) / ((1 - u) * p)))
            .withColumn("bucket", F.floor(F.col("rank") / (1 + F.col("rank")) * RANK_BUCKETS)))


def mixing_plan(sized: DataFrame, seed: int = 1, **shares) -> DataFrame:
    """What settles the copies of every document, one row per source, from (id, source, size) rows.

    Rows with equal ids, null ones too, are drawn together; where ids may repeat or miss, take a struct of the id and a
    hash of the text instead. An empty table gives an empty plan.

    whole: copies of each document. scale: its probability of one more, per unit of its length's weight.
    last: the rank and id of the last document drawn. swapped: one document whose draw is turned round because
    that brings the words nearer the target.
    """
    sized = sized.select("id", "source", "size")
    classes = stored(sized.groupBy("source", _length_weight("size").alias("weight")).agg(F.sum("size").alias("size")), "mix-lengths")
    targets = source_targets(classes, **shares)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = (targets.select("*", whole.alias("whole"), (F.col("target") - whole * F.col("source_size")).alias("rest"))
               .withColumn("source_key", F.struct("source")))
    targets = stored(targets.join(_inclusion_scales(classes, targets), "source_key", "left")
                     .withColumn("rest", F.col("rest") - F.coalesce("certain", F.lit(0))), "mix-targets")
    ranked = _ranked(sized.where("size > 0").withColumn("source_key", F.struct("source")).drop("source")
                     .join(targets.where("rest > 0").select("source_key", "scale", "rest"), "source_key"), seed).where("probability < 1")
    filled = (ranked.groupBy("source_key", "rest", "bucket").agg(F.sum("size").alias("words"))
              .withColumn("before", F.sum("words").over(Window.partitionBy("source_key").orderBy("bucket")) - F.col("words"))
              .where("before <= rest and rest < before + words").select("source_key", "bucket", "before"))
    in_order = Window.partitionBy("source_key").orderBy("rank", "id")
    last = (ranked.join(filled, ["source_key", "bucket"])
            .withColumn("before", F.col("before") + F.sum("size").over(in_order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
            .groupBy("source_key").agg(F.max(F.when(F.col("before") + F.col("size") / 2 <= F.col("rest"),
                                                     F.struct("rank", "id"))).alias("last"),
                                       F.min("bucket").alias("edge")))
    last = stored(last, "mix-last")
    drawn = ranked.join(last, "source_key").withColumn(
        "drawn", (F.col("bucket") < F.col("edge")) | F.coalesce(F.struct("rank", "id") <= F.col("last"), F.lit(False)))
    missing = drawn.groupBy("source_key").agg((F.max("rest") - F.sum(F.when(F.col("drawn"), F.col("size")).otherwise(0))).alias("missing"))
    off = F.abs(F.col("size") - F.abs("missing"))
    swap = (drawn.join(missing, "source_key").where((F.col("drawn") == (F.col("missing") < 0)) & (off < F.abs("missing")))
            .groupBy("source_key").agg(F.min(F.struct(off.alias("off"), "rank", "id"))["id"].alias("swapped")))
    return stored(targets.join(last, "source_key", "left").join(swap, "source_key", "left").select(
        "source_key", "source_size", "target", "whole", "scale", "last", "edge", "swapped"), "mix-plan")


def with_copies(sized: DataFrame, plan: DataFrame, seed: int = 1) -> DataFrame:
    """(id, source, size, ...) rows with source_size, target and copies: how often the mix takes the document.

    Other columns stay as they are, whatever their names; earlier columns named like the new ones are replaced.
    """
    new = ["source_size", "target", "copies"]
    rows = sized.select(F.struct(*[f"`{c}`" for c in sized.columns if c not in new]).alias("row"), "id", "size",
                        F.struct("source").alias("source_key"))
    ranked = _ranked(rows.join(plan, "source_key", "left"), seed)
    drawn = F.coalesce((F.col("bucket") < F.col("edge")) | (F.struct("rank", "id") <= F.col("last")), F.lit(False))
    turned = F.col("id").eqNullSafe(F.col("swapped")) & F.col("swapped").isNotNull()
    more = F.coalesce(F.col("probability") >= 1, F.lit(False)) | ((F.col("size") > 0) & (drawn != turned))
    return ranked.withColumn("copies", (F.coalesce("whole", F.lit(0)) + more.cast("int")).cast("int")).select("row.*", *new)
