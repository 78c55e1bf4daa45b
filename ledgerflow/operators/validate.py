"""Checks of reported facts against rule tables.

Findings are returned as rows; facts are never removed. Both rule tables
are keyed by concept and small, and the planner broadcasts them from their
size; the fact side is only ever scanned and partially aggregated.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import strip_unit_prefix
from ledgerflow.operators.facts import distinct_rows

GROUP_KEY = ["file", "context_ref", "unit_ref", "start", "end_instant"]
_PLAIN_NUMBER = "^-?[0-9]+(\\.[0-9]+)?\\z"
AMOUNT = "decimal(38,6)"
MOST_PLACES, LEAST_PLACES = 6, -31


def validate_units(fact_rows: DataFrame, unit_rules: DataFrame) -> DataFrame:
    """Rows whose concept has unit rules and whose unit is not among them."""
    rows = distinct_rows(fact_rows, "name", strip_unit_prefix("unit_ref").alias("unit"))
    ruled = unit_rules.select("name").distinct()
    allowed = unit_rules.select("name", "unit").distinct()
    return rows.join(ruled, "name", "left_semi").join(allowed, ["name", "unit"], "left_anti").select(
        "file", "line", "name", "unit"
    )


def round_half_away(x: Column, places: Column) -> Column:
    """x rounded half away from zero to ``places`` decimals; negative places round to tens and up.

    Null places means exact. Amounts have six decimals and 32 digits before them, so
    more places change nothing and fewer than -31 leave nothing. The remainder decides,
    without a division that would round on its own. A result too large is null.
    """
    steps = F.array(*[F.lit(str(Decimal(1).scaleb(-p))).cast(AMOUNT) for p in range(MOST_PLACES, LEAST_PLACES - 1, -1)])
    step = F.element_at(steps, F.lit(MOST_PLACES + 1) - F.greatest(F.least(places, F.lit(MOST_PLACES)), F.lit(LEAST_PLACES)))
    mag = F.abs(x)
    rest = mag % step
    down = (mag - rest).cast(AMOUNT)
    rounded = F.when(rest >= step - rest, F.try_add(down, step)).otherwise(down).cast(AMOUNT)
    rounded = F.when(places < LEAST_PLACES, F.lit(0).cast(AMOUNT)).otherwise(rounded)
    return F.when(places.isNull(), x).otherwise(F.when(x < 0, -rounded).otherwise(rounded))


def _dims_empty(c: Column) -> Column:
    return c.isNull() | c.isin("", "[]")


def validate_calculations(fact_rows: DataFrame, calc_rules: DataFrame) -> DataFrame:
    """Totals that differ from the weighted sum of their reported parts.

    Facts are grouped by (file, context, unit, period); a concept with more
    than one distinct value in a group is skipped. Both sides are rounded
    half away from zero to the total's stated decimals before comparing. A sum
    too large for an amount is reported with null ``computed``.
    """
    usable = fact_rows.where(_dims_empty(F.col("dimensions")) & F.col("value").rlike(_PLAIN_NUMBER))
    rows = distinct_rows(
        usable, "context_ref", "unit_ref", "start", "end_instant", "name", "dec",
        F.col("value").try_cast(AMOUNT).alias("amount"),
    )
    facts = (
        rows.groupBy(*GROUP_KEY, "name")
        .agg(
            F.count_distinct("amount").alias("n_values"),
            F.min("amount").alias("amount"),
            F.min(F.col("dec").try_cast("int")).alias("places"),
        )
        .where(F.col("n_values") == 1)
        .drop("n_values")
    )
    rules = calc_rules.select("parent", "child", "weight").distinct()
    # Each fact enters once per role it plays: as a weighted part of a parent,
    # and as the reported total of its own concept. One aggregate per
    # (group, parent) then sees both sides, so no join of the two is needed;
    # the rule tables are small and broadcast by the planner.
    as_part = facts.join(rules.withColumnRenamed("child", "name"), "name").select(
        *GROUP_KEY, "parent",
        (F.col("weight").cast(AMOUNT) * F.col("amount")).alias("part"),
        F.lit(None).cast(AMOUNT).alias("total"), F.lit(None).cast("int").alias("places"),
    )
    parents = rules.select(F.col("parent").alias("name")).distinct()
    as_total = facts.join(parents, "name", "left_semi").select(
        *GROUP_KEY, F.col("name").alias("parent"),
        F.lit(None).cast(AMOUNT).alias("part"), F.col("amount").alias("total"), "places",
    )
    joined = (
        as_part.unionByName(as_total)
        .groupBy(*GROUP_KEY, "parent")
        .agg(
            F.try_sum("part").try_cast(AMOUNT).alias("computed"),
            F.count("part").alias("n_parts"),
            F.max("total").alias("reported"),
            F.count("total").alias("n_totals"),
            F.max("places").alias("places"),
        )
        .where((F.col("n_parts") > 0) & (F.col("n_totals") > 0))
    )
    mismatch = round_half_away(F.col("reported"), F.col("places")) != round_half_away(
        F.col("computed"), F.col("places")
    )
    return joined.where(mismatch | F.col("computed").isNull()).select(*GROUP_KEY, "parent", "reported", "computed")
