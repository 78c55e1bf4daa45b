"""Row numbers, for tables whose ids may be missing or repeat."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.tables import materialize


def number_rows(documents: DataFrame) -> DataFrame:
    """Each row as ``document``, whatever its columns are called, with its number as ``row``.

    The numbers are written with the rows, so they stay the same however often the table is read.
    """
    return materialize(documents.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("row")), "numbered-rows")


def by_row(rows: DataFrame) -> DataFrame:
    """The documents with their row number as ``doc_id``."""
    return rows.select(F.col("document").withField("doc_id", F.col("row")).alias("document")).select("document.*")


def choose_rows(rows: DataFrame, numbers: DataFrame, how: str = "left_semi") -> DataFrame:
    """The documents whose row number is among the ``doc_id`` of ``numbers``, or with ``left_anti`` all others.

    The numbers are written first. Spark then knows their size and, unless they are very many, sends them
    to the documents instead of shuffling whole texts.
    """
    chosen = materialize(numbers.select(F.col("doc_id").alias("row")).distinct(), "chosen-rows")
    return rows.join(chosen, "row", how).select("document.*")
