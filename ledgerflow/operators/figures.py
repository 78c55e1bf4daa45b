"""Typed figures of successive reports: what was known when, wrong scales, renamed concepts and missing totals.

All functions take figures with ``figure_id``, ``report_id``, ``entity_id``, ``published_day``, ``taxonomy``,
``name``, ``unit``, ``period_start``, ``period_end`` and ``value``, one row per figure of a report.
A balance sheet figure has no ``period_start``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.tables import materialize

PERIOD = ["entity_id", "unit", "period_start", "period_end"]
FIGURE = ["entity_id", "name", "unit", "period_start", "period_end"]
REPORT_PERIOD = ["entity_id", "report_id", "unit", "period_start", "period_end"]

LEAST_REPORTS = 3
LEAST_SHARE = 0.5
TOTAL = "decimal(38,2)"
AMOUNT = "decimal(38,6)"

# Each measure with its numerator and its divisor.
MEASURES = {"solvency": ("fsa:Equity", "fsa:Assets"), "margin": ("fsa:ProfitLoss", "fsa:Revenue")}


def figures_as_of(figures: DataFrame) -> DataFrame:
    """For each figure, the stretches of days over which one value was the last published.

    ``known_to`` is null while the value still holds. Reports of one day are reduced to the
    last of them first, so each figure's history is one short run of days.
    """
    daily = figures.where("value IS NOT NULL").groupBy(*FIGURE, "published_day").agg(
        F.max(F.struct("report_id", "figure_id", "value")).alias("last"))
    history = Window.partitionBy(*FIGURE).orderBy("published_day")
    changes = daily.withColumn("before", F.lag("last.value").over(history)).where("before IS NULL OR before <> last.value")
    return changes.select(
        *FIGURE, F.col("published_day").alias("known_from"), F.date_sub(F.lead("published_day").over(history), 1).alias("known_to"),
        F.col("last.value").alias("value"), F.col("last.report_id").alias("report_id"))


def known_on(stretches: DataFrame, day: date) -> DataFrame:
    """Every figure known on ``day``, once, with its value of that day."""
    return stretches.where((F.col("known_from") <= F.lit(day)) & (F.col("known_to").isNull() | (F.col("known_to") >= F.lit(day))))


def _median(column: str) -> Column:
    """The middle value, the lower of the two if there are two."""
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {column})")


def scale_errors(figures: DataFrame) -> DataFrame:
    """Reports whose figures are a thousand or a million times too small or too large.

    A report's factor is the median of its figures' sizes, each divided by the usual size of that
    figure at its company. ``power`` is the factor's nearest power of 1000.
    """
    sizes = figures.where("value <> 0").select("entity_id", "report_id", "name", "unit", F.abs("value").cast("double").alias("size"))
    judged = sizes.groupBy("entity_id").agg(F.count_distinct("report_id").alias("reports")).where(F.col("reports") >= LEAST_REPORTS)
    usual = sizes.groupBy("entity_id", "name", "unit").agg(_median("size").alias("usual"))
    ratios = sizes.join(judged.select("entity_id"), "entity_id", "left_semi").join(usual, ["entity_id", "name", "unit"]).select(
        "entity_id", "report_id", (F.col("size") / F.col("usual")).alias("ratio"))
    factors = ratios.groupBy("entity_id", "report_id").agg(_median("ratio").alias("factor"))
    return factors.withColumn("power", F.round(F.log10("factor") / 3).cast("int")).where("power <> 0")


def concept_crosswalk(figures: DataFrame) -> DataFrame:
    """Concepts that a later taxonomy version renamed, found by comparatives that repeat an amount under a new name.

    Names are only paired where they state the same amount for the same company and period, so
    the pairs stay few. ``share`` is the part of the companies with a later report on such a period that
    repeat the amount under the new name.
    """
    rows = figures.where("value <> 0").select(*PERIOD, "name", "taxonomy", "value").distinct()
    spans = rows.groupBy("name").agg(F.min("taxonomy").alias("first"), F.max("taxonomy").alias("last"))
    stated = rows.select(*PERIOD, "name", "value").distinct().join(spans, "name")
    old, new = stated.alias("o"), stated.alias("n")
    same = F.expr("o.entity_id = n.entity_id AND o.unit = n.unit AND o.period_start <=> n.period_start "
                  "AND o.period_end = n.period_end AND o.value = n.value AND o.last < n.first")
    companies = old.join(new, same).groupBy(F.col("o.name").alias("old_name"), F.col("n.name").alias("new_name")).agg(
        F.count_distinct("o.entity_id").alias("companies"))
    latest = rows.groupBy(*PERIOD).agg(F.max("taxonomy").alias("latest"))
    later = F.expr("o.entity_id = l.entity_id AND o.unit = l.unit AND o.period_start <=> l.period_start "
                   "AND o.period_end = l.period_end AND l.latest > o.last")
    possible = old.join(latest.alias("l"), later).groupBy(F.col("o.name").alias("old_name")).agg(
        F.count_distinct("o.entity_id").alias("possible"))
    best = companies.groupBy("old_name").agg(F.min(F.struct((-F.col("companies")).alias("fewer"), "new_name")).alias("best"))
    return best.join(possible, "old_name").select(
        "old_name", "best.new_name", (-F.col("best.fewer")).alias("companies"), "possible",
        (-F.col("best.fewer") / F.col("possible")).alias("share")).where(F.col("share") >= LEAST_SHARE)


def ordered_rules(rules: list[tuple[str, str, int]]) -> list[tuple[str, list[tuple[str, int]]]]:
    """Every total with its parts, totals that others are made of first.

    Totals that depend on each other have no such order. They can still follow from stated parts, so
    the list is then repeated as often as the longest chain through them could need.
    """
    parts: dict[str, dict[str, int]] = {}
    for parent, child, weight in sorted(rules):
        parts.setdefault(parent, {})[child] = weight
    done, order, circular = set(), [], 0
    for root in parts:
        stack = [(root, iter(parts[root]))]
        path = {root}
        while stack and root not in done:
            name, rest = stack[-1]
            child = next((c for c in rest if c in parts and c not in done), None)
            if child is None:
                stack.pop()
                path.discard(name)
                if name not in done:
                    done.add(name)
                    order.append((name, list(parts[name].items())))
            elif child in path:
                circular = len(parts)
            else:
                path.add(child)
                stack.append((child, iter(parts[child])))
    return order * max(1, circular)


def derived_totals(figures: DataFrame, calc_rules: DataFrame) -> DataFrame:
    """Totals that a report leaves out but whose parts it states, through all levels of the rules.

    The figures of one report and period are gathered into one map, which holds a concept at
    most once, and the rules are applied to it in order. So all levels take a single shuffle. The rules are
    a small fixed table.
    """
    rules = ordered_rules([tuple(r) for r in calc_rules.select("parent", "child", "weight").distinct().collect()])
    spark = figures.sparkSession
    schema = "rules array<struct<parent: string, parts: array<struct<child: string, weight: int>>>>"
    known_rules = spark.createDataFrame([(rules,)], schema).select("rules").scalar()
    stated = figures.where("value IS NOT NULL").groupBy(*REPORT_PERIOD, "name").agg(
        F.min("value").cast(TOTAL).alias("value"), (F.min("value") != F.max("value")).alias("unclear"))
    # Level 0 is stated. A name stated with several values holds its place without a value.
    entry = F.struct("name", F.struct(F.when(~F.col("unclear"), F.col("value")).alias("value"), F.lit(0).alias("level")))
    groups = stated.groupBy(*REPORT_PERIOD).agg(F.map_from_entries(F.collect_list(entry)).alias("known")).withColumn("rules", known_rules)

    def derive(known: Column, rule: Column) -> Column:
        def part(p: Column) -> Column:
            return F.try_element_at(known, p["child"])

        complete = F.forall(rule["parts"], lambda p: part(p)["value"].isNotNull())
        value = F.aggregate(rule["parts"], F.lit(0).cast(TOTAL), lambda total, p: (total + part(p)["value"] * p["weight"]).cast(TOTAL))
        level = F.aggregate(rule["parts"], F.lit(0), lambda most, p: F.greatest(most, part(p)["level"])) + 1
        found = F.create_map(rule["parent"], F.struct(value.alias("value"), level.alias("level")))
        return F.when(complete & ~F.map_contains_key(known, rule["parent"]), F.map_concat(known, found)).otherwise(known)

    filled = groups.select(*REPORT_PERIOD, F.explode(F.aggregate("rules", F.col("known"), derive)).alias("name", "total"))
    return filled.where("total.level > 0").select(*REPORT_PERIOD, "name", "total.value", "total.level")


def latest_names(crosswalk: DataFrame) -> DataFrame:
    """Every renamed concept with the last of its names, as ``name`` and ``concept``.

    A new name is always younger than the old one, so renames form chains without circles. Each
    pass doubles the distance that a name has been followed.
    """
    names = materialize(crosswalk.select(F.col("old_name").alias("name"), F.col("new_name").alias("concept")), "renamed-concepts")
    while True:
        onward = names.select(F.col("name").alias("concept"), F.col("concept").alias("next"))
        followed = names.join(onward, "concept", "left")
        if followed.where("next IS NOT NULL").isEmpty():
            return names
        names = materialize(followed.select("name", F.coalesce("next", "concept").alias("concept")), "renamed-concepts")


def _rescaled(value: Column, power: Column) -> Column:
    """``value`` divided by 1000 to the ``power``; null if the result has more than 32 digits before the point."""
    step = F.concat(F.lit("1"), F.repeat(F.lit("000"), F.abs(power))).try_cast("decimal(38,0)")
    return F.when(power > 0, F.try_divide(value, step)).when(power < 0, F.try_multiply(value, step)).otherwise(value).cast(AMOUNT)


def account_series(figures: DataFrame) -> DataFrame:
    """One comparable series per company and concept from the figures of all its reports.

    Renamed concepts go by their last name, and reports in a wrong scale are put right. Where
    several reports state a figure, the last published one counts.
    """
    figures = figures.where("value IS NOT NULL")
    scales = scale_errors(figures).select("entity_id", "report_id", "power")
    rows = figures.join(latest_names(concept_crosswalk(figures)), "name", "left").join(scales, ["entity_id", "report_id"], "left")
    value = _rescaled(F.col("value").cast(AMOUNT), F.coalesce("power", F.lit(0)))
    key = ["entity_id", "concept", "unit", "period_start", "period_end"]
    # A report's own figures come together first, so that counting reports needs no list of them.
    reports = rows.withColumn("concept", F.coalesce("concept", "name")).groupBy(*key, "report_id").agg(
        F.max(F.struct("published_day", "report_id", "figure_id", value.alias("value"))).alias("last"))
    return reports.groupBy(*key).agg(F.max("last").alias("last"), F.count(F.lit(1)).alias("reports")).select(
        *key, "last.value", "last.report_id", "reports")


def _standings(ratios: DataFrame) -> DataFrame:
    """For each measure, year and ratio, the number of ``peers`` and how many of them are ``not_above`` it.

    Equal ratios are counted together. They are then totalled in bands, about one per cent wide and
    fewer than 20,000, so no task has to put all companies of a year in order.
    """
    size = F.abs("ratio").cast("double")
    band = F.floor(F.signum(F.col("ratio").cast("double")) * F.log1p(size * 1000) * 100)
    counts = ratios.groupBy("measure", "year", "ratio").agg(F.count(F.lit(1)).alias("rows")).withColumn("band", band)
    year = Window.partitionBy("measure", "year")
    bands = counts.groupBy("measure", "year", "band").agg(F.sum("rows").alias("in_band")).select(
        "measure", "year", "band", F.sum("in_band").over(year).alias("peers"),
        (F.sum("in_band").over(year.orderBy("band")) - F.col("in_band")).alias("below"))
    within = F.sum("rows").over(Window.partitionBy("measure", "year", "band").orderBy("ratio"))
    return counts.withColumn("within", within).join(bands, ["measure", "year", "band"]).select(
        "measure", "year", "ratio", "peers", (F.col("below") + F.col("within")).alias("not_above"))


def peer_benchmarks(series: DataFrame) -> DataFrame:
    """Where each company stands among all companies, by measure and year.

    ``series`` comes from ``account_series``. A company counts once per measure and year, with its
    last period that gives a ratio. ``percentile`` is the share of companies whose ratio isn't above its own.
    """
    names = sorted({name for pair in MEASURES.values() for name in pair})
    periods = series.where(F.col("concept").isin(names)).groupBy(*PERIOD).agg(
        *(F.max(F.when(F.col("concept") == name, F.col("value"))).alias(name) for name in names))

    def ratio(top: str, bottom: str) -> Column:
        divisor = F.col(f"`{bottom}`")
        return F.when(divisor > 0, F.try_divide(F.col(f"`{top}`"), divisor)).cast(AMOUNT)

    measures = F.array(*(F.struct(F.lit(m).alias("measure"), ratio(*pair).alias("ratio")) for m, pair in MEASURES.items()))
    found = periods.select(*PERIOD, F.inline(measures)).where("ratio IS NOT NULL")
    order = F.struct((-F.unix_date("period_end")).alias("age"), "period_start", "unit", "ratio")
    ratios = found.groupBy("entity_id", "measure", F.year("period_end").alias("year")).agg(F.min(order).alias("first")).select(
        "entity_id", "measure", "year", "first.ratio")
    return ratios.join(_standings(ratios), ["measure", "year", "ratio"]).select(
        "entity_id", "measure", "year", "ratio", "peers", (F.col("not_above") / F.col("peers")).alias("percentile"))
