"""How well concepts are represented, and audits of the fact files.

Coverage is computed from (company, concept) pairs, never from a
materialised company-by-concept matrix: the mean of a concept's presence
column equals the number of companies reporting it over all companies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions import clean_label, parse_entity_id, safe_length, strip_newlines
from ledgerflow.operators.facts import distinct_rows
from ledgerflow.tables import FACT_TEXT_COLUMNS

# Lower bounds of the coverage bands, as fifths of the company count.
BAND_FIFTHS = [1, 2, 3, 4]


def company_concepts(fact_rows: DataFrame) -> DataFrame:
    """(company, concept) of every valid-id fact row, repeats included."""
    return fact_rows.select(
        parse_entity_id("entity_identifier").alias("entity_id"), "name"
    ).where(F.col("entity_id").isNotNull())


def concept_coverage(pairs: DataFrame) -> DataFrame:
    """Companies per concept and the company total, in one pass over the facts.

    A rollup over the concept yields the per-concept distinct counts and,
    in its grand-total row, the number of companies. Distinct pairs are
    combined map-side first, so neither a concept reported by every company
    nor a company reporting far more rows than the others lands in one
    task. The total then reaches every concept row through a window over
    the concept rows only, which are bounded by the number of concepts.
    """
    counts = (
        pairs.rollup("name")
        .agg(F.count_distinct("entity_id").alias("companies"), F.grouping_id().alias("level"))
    )
    everything = Window.partitionBy()
    total = F.max(F.when(F.col("level") == 1, F.col("companies"))).over(everything)
    return counts.select("name", "companies", "level", total.alias("total")).where(F.col("level") == 0).drop("level")


def feature_means(fact_rows: DataFrame) -> DataFrame:
    """Share of companies reporting each concept: the mean of its presence column."""
    return concept_coverage(company_concepts(fact_rows)).select(
        "name", (F.col("companies") / F.col("total")).cast("double").alias("mean")
    )


def _band(companies, total):
    # Exact: companies / total >= k / 5 exactly when 5 * companies >= k * total.
    band = F.lit(0.0)
    for k in BAND_FIFTHS:
        band = F.when(companies * 5 >= total * k, F.lit(k / 5.0)).otherwise(band)
    return band


def coverage_bands(fact_rows: DataFrame) -> DataFrame:
    """Each concept's mean and band; ``lowest`` marks the lowest non-empty band."""
    return pair_coverage_bands(company_concepts(fact_rows))


def pair_coverage_bands(pairs: DataFrame) -> DataFrame:
    """The coverage bands of (entity_id, name) pairs from any source."""
    banded = concept_coverage(pairs).select(
        "name",
        (F.col("companies") / F.col("total")).cast("double").alias("mean"),
        _band(F.col("companies"), F.col("total")).alias("band"),
    )
    lowest = F.min("band").over(Window.partitionBy())
    return banded.withColumn("lowest", F.col("band") == lowest)


def coverage_report(bands: DataFrame) -> DataFrame:
    """Number of concepts in each non-empty band."""
    return bands.groupBy("band").agg(
        F.count(F.lit(1)).alias("concepts"), F.bool_or("lowest").alias("lowest")
    )


def lowest_band_labels(bands: DataFrame) -> DataFrame:
    """Concepts of the lowest band, with plain chart labels."""
    return bands.where("lowest").select(
        "name", "mean", clean_label(F.concat(F.lit("avg("), F.col("name"), F.lit(")"))).alias("label")
    )


def approx_concept_coverage(fact_rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate companies and share per concept, from HyperLogLog++ sketches.

    The sketches merge map-side, so a concept reported by most companies
    never gathers its company ids into one task.
    """
    valid = company_concepts(fact_rows)
    total = valid.select(F.countDistinct("entity_id")).scalar()
    est = valid.groupBy("name").agg(
        F.approx_count_distinct("entity_id", rsd).cast("double").alias("companies_est")
    )
    return est.select("name", "companies_est", (F.col("companies_est") / total).alias("share_est"))


def clean_labels(fact_rows: DataFrame) -> DataFrame:
    """Chart label for the generated mean column of every concept."""
    names = fact_rows.select("name").distinct()
    generated = F.concat(F.lit("avg("), F.col("name"), F.lit(")"))
    return names.select("name", clean_label(generated).alias("label"))


# Aggregates a group summary may apply, by name.
SUMMARY_FUNCTIONS = {
    "count": F.count,
    "count_distinct": F.count_distinct,
    "min": F.min,
    "max": F.max,
    "sum": F.sum,
    "avg": F.avg,
}


def group_summary(df: DataFrame, columns: Sequence[str], functions: Sequence[str]) -> DataFrame:
    """Group by the columns and apply every function to each of those columns as ``f_c``."""
    exprs = [SUMMARY_FUNCTIONS[f](F.col(c)).alias(f"{f}_{c}") for f in functions for c in columns]
    return df.groupBy(*columns).agg(*exprs)


def size_audit(fact_rows: DataFrame, cell_limit: int = 100_000, row_limit: int = 1_000_000) -> DataFrame:
    """Per file: rows with the header, the longest cell and cells at or over the limit.

    Lengths are measured after line breaks are removed, null counting as 0.
    """
    lengths = F.array(*[safe_length(strip_newlines(c)) for c in FACT_TEXT_COLUMNS])
    per_row = distinct_rows(
        fact_rows,
        F.array_max(lengths).alias("longest"),
        F.size(F.filter(lengths, lambda n: n >= cell_limit)).alias("large"),
    )
    return (
        per_row.groupBy("file")
        .agg(
            (F.count(F.lit(1)) + 1).alias("rows"),
            F.max("longest").cast("int").alias("max_cell"),
            F.sum("large").cast("bigint").alias("large_cells"),
        )
        .withColumn("too_many_rows", F.col("rows") > row_limit)
    )


def nest_accounts(fact_rows: DataFrame) -> DataFrame:
    """One record per fact file with its facts sorted by line.

    A group is one file, which the converter already holds in one piece.
    """
    fact = F.struct("line", "name", "context_ref", "unit_ref", "start", "end_instant", "value")
    return (
        distinct_rows(fact_rows, "name", "context_ref", "unit_ref", "start", "end_instant", "value")
        .groupBy("file")
        .agg(F.count(F.lit(1)).cast("int").alias("n_facts"), F.sort_array(F.collect_list(fact)).alias("facts"))
    )
