"""Peer groups: companies whose reports contain similar concepts."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.profile import company_concepts
from ledgerflow.tables import materialize

SEGMENTS = 8
STARTS = 6
MOST_PASSES = 60

# Concepts that take part in the search for segments, the most widely reported first. All take part in the distances.
CONCEPTS = 1 << 18


def _search(companies: DataFrame, k: int) -> DataFrame:
    """``entity_id`` and ``segment`` of the tightest of several k-means runs."""
    vectors = CountVectorizer(inputCol="concepts", outputCol="features", binary=True, vocabSize=CONCEPTS).fit(companies)
    features = vectors.transform(companies).select("entity_id", "features")
    models = [KMeans(k=k, seed=seed, maxIter=MOST_PASSES, predictionCol="segment").fit(features) for seed in range(STARTS)]
    # A run that left a segment empty is only taken if all did.
    best = min(models, key=lambda model: (0 in model.summary.clusterSizes, model.summary.trainingCost))
    return best.transform(features).select("entity_id", "segment")


def company_segments(fact_rows: DataFrame, k: int = SEGMENTS) -> DataFrame:
    """Every company with its segment and its distance from the segment's mean.

    A company is the set of concepts that it reports, as a vector of 0 and 1. ``k`` is lowered
    to the number of different sets. Vectors stay sparse: for a set ``x`` and a mean ``m``, the squared
    distance is the sum of ``m * m`` over all concepts plus that of ``1 - 2 * m`` over those in ``x``.
    """
    companies = materialize(company_concepts(fact_rows).groupBy("entity_id").agg(
        F.sort_array(F.collect_set("name")).alias("concepts")), "company-concepts")
    k = companies.select("concepts").distinct().limit(k).count()
    if k < 2 or companies.where(F.size("concepts") > 0).isEmpty():
        grouped = companies.select("entity_id", F.lit(0).alias("segment"))
    else:
        grouped = _search(companies, k)
    members = materialize(companies.join(grouped, "entity_id"), "company-segments")
    sizes = members.groupBy("segment").agg(F.count(F.lit(1)).alias("companies"))
    cells = members.select("entity_id", "segment", F.explode("concepts").alias("name"))
    means = cells.groupBy("segment", "name").count().join(sizes, "segment").select(
        "segment", "name", (F.col("count") / F.col("companies")).alias("mean"))
    squares = means.groupBy("segment").agg(F.sum(F.col("mean") * F.col("mean")).alias("squares"))
    own = cells.join(means, ["segment", "name"]).groupBy("entity_id").agg(F.sum(1 - 2 * F.col("mean")).alias("own"))
    squared = F.coalesce("squares", F.lit(0.0)) + F.coalesce("own", F.lit(0.0))
    return members.join(squares, "segment", "left").join(own, "entity_id", "left").select(
        "entity_id", F.col("segment").cast("int").alias("segment"), F.sqrt(F.greatest(squared, F.lit(0.0))).alias("distance"))
