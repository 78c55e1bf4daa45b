"""Vector jobs over the embeddings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.functions import vector_abs as abs_values
from ledgerflow.operators import neighbours
from ledgerflow.tables import read_table


def vector_abs(spark: SparkSession, root: str) -> DataFrame:
    """Element-wise absolute value of each embedding, as doubles."""
    vectors = read_table(spark, root, "embeddings")
    return vectors.select("vec_id", abs_values("embedding").alias("magnitude"))


VECTOR_ABS_SQL = """
SELECT vec_id, list_transform(embedding, lambda x: abs(CAST(x AS DOUBLE))) AS magnitude FROM embeddings
"""


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten most similar other vectors of every embedding."""
    return neighbours.nearest_vectors(read_table(spark, root, "embeddings"))
