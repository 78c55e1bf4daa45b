"""The account pivot: one cell per company and concept.

The pivot stays long (entity_id, name, value) for as long as possible, so its
plan does not grow with the number of concepts; the wide table is produced
last, from one map per company.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import parse_date, parse_entity_id
from ledgerflow.operators.facts import filter_valid_ids, valid_fact_values

ACCOUNT_KEY = ["entity_id", "name"]


def distinct_facts(fact_rows: DataFrame) -> DataFrame:
    """Unique facts over company, concept, cleaned value, unit and period."""
    return (
        valid_fact_values(fact_rows, distinct=False)
        .select("name", "entity_id", "value", "unit_ref", "start", "end_instant")
        .distinct()
    )


def count_fact_occurrences(fact_rows: DataFrame) -> DataFrame:
    """How many distinct lines report each (company, concept, value, period, unit)."""
    keys = ["entity_id", "name", "value", "start", "end_instant", "unit_ref"]
    return (
        valid_fact_values(fact_rows)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def pivot_accounts(fact_rows: DataFrame) -> DataFrame:
    """Largest cleaned value per company and concept, by code point order.

    Max ignores repeats, so the rows are not reduced to distinct lines first:
    the partial aggregate before the shuffle already collapses a company's
    rows, which also defuses a company that files far more than the others.
    """
    return (
        valid_fact_values(fact_rows, distinct=False)
        .groupBy(*ACCOUNT_KEY)
        .agg(F.max("value").alias("value"))
    )


def accounts_of_facts(facts: DataFrame) -> DataFrame:
    """Largest value per company, namespace and concept, for facts taken from filings themselves."""
    return facts.groupBy("entity_id", "namespace", "concept").agg(F.max("value").alias("value"))


def pivot_accounts_by_period(fact_rows: DataFrame) -> DataFrame:
    """Largest cleaned value per company, period end and concept."""
    return (
        valid_fact_values(fact_rows, distinct=False)
        .withColumn("period_end", parse_date("end_instant"))
        .where(F.col("period_end").isNotNull())
        .groupBy("entity_id", "period_end", "name")
        .agg(F.max("value").alias("value"))
    )


def pivot_accounts_mode(fact_rows: DataFrame) -> DataFrame:
    """Most frequent cleaned value per company and concept; ties go to the greatest value."""
    counted = (
        valid_fact_values(fact_rows)
        .groupBy("entity_id", "name", "value")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )
    best = F.max(
        F.when(F.col("value").isNotNull(), F.struct("occurrences", "value"))
    ).alias("best")
    return counted.groupBy(*ACCOUNT_KEY).agg(best).select(
        "entity_id", "name", F.col("best.value").alias("value"),
        F.col("best.occurrences").alias("occurrences"),
    )


def pivot_presence(fact_rows: DataFrame, concepts: list[str] | None = None, counts: bool = False) -> DataFrame:
    """Company-by-concept matrix: 1 if the company reported the concept, else 0.

    Each company's reported concepts are gathered into one map of concept to
    lines (bounded by the number of concepts), then the sorted concept list
    is laid over it. ``counts=True`` gives the number of distinct lines
    instead of a 0/1 flag.
    """
    if counts:
        # Counting lines needs one row per line, so copies are dropped first.
        valid = filter_valid_ids(fact_rows).select("entity_id", "name")
    else:
        valid = fact_rows.select(
            parse_entity_id("entity_identifier").alias("entity_id"), "name"
        ).where(F.col("entity_id").isNotNull())
    if concepts is None:
        concepts = concept_names(valid)
    per_pair = valid.groupBy("entity_id", "name").agg(F.count(F.lit(1)).alias("n"))
    per_company = per_pair.groupBy("entity_id").agg(
        F.map_from_entries(F.collect_list(F.struct("name", "n"))).alias("reported")
    )
    all_concepts = F.array(*[F.lit(n) for n in concepts]).cast("array<string>")
    laid = per_company.select("entity_id", F.explode(all_concepts).alias("name"), "reported")
    n = F.coalesce(F.try_element_at(F.col("reported"), F.col("name")), F.lit(0))
    value = n.cast("bigint") if counts else (n > 0).cast("int")
    return laid.select("entity_id", "name", value.alias("present"))


def concept_names(df: DataFrame) -> list[str]:
    """Sorted distinct concept names: metadata for laying out a wide table."""
    rows = df.select("name").where(F.col("name").isNotNull()).distinct().collect()
    return sorted(r["name"] for r in rows)


def unique_column_names(names: list[str]) -> list[str]:
    """Column names for concepts, unique even where Spark ignores case."""
    seen: dict[str, int] = {"id": 1}
    out = []
    for n in names:
        key = n.lower()
        if key in seen:
            seen[key] += 1
            candidate = f"{n}_{seen[key]}"
            while candidate.lower() in seen:
                seen[key] += 1
                candidate = f"{n}_{seen[key]}"
            seen[candidate.lower()] = 1
            out.append(candidate)
        else:
            seen[key] = 1
            out.append(n)
    return out


def wide_accounts(accounts: DataFrame, concepts: list[str] | None = None) -> tuple[DataFrame, dict[str, str]]:
    """One row per company (column ``id``) and one string column per concept.

    Returns the table and the map from column name to concept name. Each
    company's cells are gathered into one map, so the plan holds one
    aggregate whatever the number of concepts.
    """
    if concepts is None:
        concepts = concept_names(accounts)
    columns = unique_column_names(concepts)
    cells = accounts.groupBy("entity_id").agg(
        F.map_from_entries(F.collect_list(F.struct("name", "value"))).alias("cells")
    )
    wide = cells.select(
        F.col("entity_id").alias("id"),
        *[F.try_element_at(F.col("cells"), F.lit(n)).alias(c) for n, c in zip(concepts, columns)],
    )
    return wide, dict(zip(columns, concepts))


def long_accounts(wide: DataFrame, column_concepts: dict[str, str], id_column: str = "id") -> DataFrame:
    """Back from the wide table to one (entity_id, name, value) row per cell."""
    pairs = [
        F.struct(F.lit(concept).alias("name"), F.col(f"`{col}`").cast("string").alias("value"))
        for col, concept in column_concepts.items()
    ]
    return wide.select(
        F.col(id_column).cast("bigint").alias("entity_id"), F.inline(F.array(*pairs))
    )


def preview_accounts(fact_rows: DataFrame, n: int = 10) -> DataFrame:
    """Every account cell of the n companies with the smallest company numbers.

    Only these companies' facts are pivoted; finding them reads the company column alone.
    """
    values = valid_fact_values(fact_rows, distinct=False)
    first = values.select("entity_id").distinct().orderBy("entity_id").limit(n)
    # At most n rows, so the broadcast is bounded by the parameter.
    chosen = values.join(F.broadcast(first), "entity_id", "left_semi")
    return chosen.groupBy(*ACCOUNT_KEY).agg(F.max("value").alias("value"))
