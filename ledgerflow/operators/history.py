"""What a company's reports say over time: uncovered stretches and figures that later reports change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions import parse_date, parse_entity_id
from ledgerflow.operators.facts import distinct_rows
from ledgerflow.operators.ingest import fact_file_day
from ledgerflow.operators.validate import AMOUNT, round_half_away

FIGURE_KEY = ["entity_id", "name", "unit_ref", "start", "end_instant"]

# A number that decimal(38,6) holds without rounding.
EXACT_AMOUNT = "^-?0*[0-9]{1,32}(\\.[0-9]{1,6}0*)?\\z"


def reporting_gaps(publications: DataFrame) -> DataFrame:
    """Stretches of days, between a company's first and last covered day, that no published period covers.

    Equal periods are reduced to one before a company's periods are put in order. Each is
    then compared with the latest end of all before it, so nested periods leave no gap.
    """
    number = F.regexp_replace(F.translate("cvr_number", " ", ""), "^DK", "")
    periods = publications.select(
        parse_entity_id(number).alias("entity_id"),
        parse_date("period.start_date").alias("first"), parse_date("period.end_date").alias("last"),
    ).where("entity_id IS NOT NULL AND first <= last").distinct()
    before = Window.partitionBy("entity_id").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    gaps = periods.withColumn("covered", F.max("last").over(before)).where("first > date_add(covered, 1)")
    return gaps.select(
        "entity_id", F.date_add("covered", 1).alias("gap_start"), F.date_sub("first", 1).alias("gap_end"),
        (F.datediff("first", "covered") - 1).alias("days"))


def _stated_places(dec: Column) -> Column:
    """The decimals that a figure is stated to; null sets no limit. No amount has digits beyond 40 places."""
    places = F.when(dec.rlike("^[+-]?[0-9]+\\z"), dec.try_cast("decimal(38,0)"))
    return F.greatest(F.least(places, F.lit(40)), F.lit(-40)).cast("int")


def restated_figures(fact_rows: DataFrame) -> DataFrame:
    """Figures that a report states otherwise than the company's report just before it.

    Both values are rounded to the coarser of their stated decimals before they are compared.
    A figure that one file states with several values is left out there.
    """
    plain = fact_rows.where(
        F.coalesce("dimensions", F.lit("")).isin("", "[]") & F.col("value").rlike(EXACT_AMOUNT))
    texts = [F.coalesce(c, F.lit("")).alias(c) for c in ("unit_ref", "start", "end_instant")]
    rows = distinct_rows(plain, "name", parse_entity_id("entity_identifier").alias("entity_id"), *texts,
                         F.col("value").try_cast(AMOUNT).alias("value"), _stated_places(F.col("dec")).alias("places"))
    stated = rows.where("entity_id IS NOT NULL AND value IS NOT NULL").groupBy(*FIGURE_KEY, "file").agg(
        F.min("value").alias("value"), F.max("value").alias("most"), F.min("places").alias("places")).where("value = most")
    order = Window.partitionBy(*FIGURE_KEY).orderBy(fact_file_day(F.col("file")), "file")
    earlier = F.lag(F.struct("file", "value", "places")).over(order)
    pairs = stated.withColumn("earlier", earlier).where("earlier IS NOT NULL AND value <> earlier.value")
    places = F.least("places", "earlier.places")
    changed = ~round_half_away(F.col("value"), places).eqNullSafe(round_half_away(F.col("earlier.value"), places))
    return pairs.where(changed).select(
        *FIGURE_KEY, "file", "value", F.col("earlier.file").alias("earlier_file"), F.col("earlier.value").alias("earlier_value"))
