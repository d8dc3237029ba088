"""Models over track nodes, fitted with Spark ML (distributed passes, no driver-side data)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunegraph.plans.graph import CatalogGraph

REGRESSION_FEATURES = [
    "danceability", "energy", "valence", "acousticness", "speechiness", "liveness",
    "instrumentalness", "loudness", "tempo",
]
# Audio features that already lie in [0, 1]; clustering compares tracks on these.
UNIT_RANGE_FEATURES = [
    "danceability", "energy", "valence", "acousticness", "speechiness", "liveness",
    "instrumentalness",
]


def popularity_regression(g: CatalogGraph) -> DataFrame:
    """Ordinary least squares of popularity on nine audio features, plus the fit's r2.

    Solved from the normal equations (one distributed pass for X'X and X'y), with
    no regularisation and no scaling; rows with any null input are left out.
    """
    cols = ["popularity", *REGRESSION_FEATURES]
    data = g.first_track(cols).select(*[F.col(c).cast("double").alias(c) for c in cols]).dropna()
    assembled = VectorAssembler(inputCols=REGRESSION_FEATURES, outputCol="features").transform(data)
    model = LinearRegression(
        featuresCol="features", labelCol="popularity", solver="normal",
        regParam=0.0, elasticNetParam=0.0, standardization=False, fitIntercept=True,
    ).fit(assembled)
    terms = [("intercept", float(model.intercept))]
    terms += [(f, float(b)) for f, b in zip(REGRESSION_FEATURES, model.coefficients.toArray())]
    terms.append(("r2", float(model.summary.r2)))
    return data.sparkSession.createDataFrame(terms, "term string, coef double")


def track_clusters(g: CatalogGraph, k: int = 8, seed: int = 7, max_rounds: int = 30) -> DataFrame:
    """Sound profiles: k-means over the seven unit-range features of every track node.

    Tracks missing any of the features are left out. Each track gets its cluster
    and its distance to the cluster centre. Centres stop moving after at most ``max_rounds``
    rounds; every track is then put to its nearest one.
    """
    data = g.first_track(UNIT_RANGE_FEATURES).dropna()
    assembled = VectorAssembler(inputCols=UNIT_RANGE_FEATURES, outputCol="features").transform(data)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster",
                   initMode="k-means||", maxIter=max_rounds).fit(assembled)
    centres = data.sparkSession.createDataFrame(
        [(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())],
        "cluster int, centre array<double>")
    scored = model.transform(assembled).join(F.broadcast(centres), "cluster")
    diff = F.zip_with(vector_to_array("features"), F.col("centre"), lambda a, b: (a - b) * (a - b))
    return scored.select(
        "track_id", F.col("cluster").cast("int").alias("cluster"),
        F.sqrt(F.aggregate(diff, F.lit(0.0), lambda acc, x: acc + x)).alias("distance"),
    )
