"""Figures of successive reports: derived totals, known values of a day and renamed concepts."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest

from ledgerflow.operators import figures

SCHEMA = ("figure_id long, report_id long, entity_id long, published_day date, taxonomy string, name string, unit string, "
          "period_start date, period_end date, value decimal(18,2)")
RULES = "parent string, child string, weight int"


def figure(number, name, value, report=1, day=1, taxonomy="2015"):
    return (number, report, 7, dt.date(2016, 1, day), taxonomy, name, "DKK", None, dt.date(2015, 12, 31), value and Decimal(value))


def _derived_in_python(rows, rules):
    """Totals by plain recursion over each report's figures."""
    parts = defaultdict(dict)
    for parent, child, weight in rules:
        parts[parent][child] = weight
    groups = defaultdict(lambda: defaultdict(set))
    for r in rows:
        if r["value"] is not None:
            groups[tuple(r[c] for c in figures.REPORT_PERIOD)][r["name"]].add(r["value"])
    out = set()
    for key, stated in groups.items():
        def total(name, path):
            if name in stated:
                return (next(iter(stated[name])), 0) if len(stated[name]) == 1 else None
            if name not in parts or name in path:
                return None
            found = {child: total(child, path | {name}) for child in parts[name]}
            if None in found.values():
                return None
            return sum(parts[name][c] * v for c, (v, _) in found.items()), 1 + max(level for _, level in found.values())

        for name in parts:
            if name not in stated and total(name, frozenset()) is not None:
                out.add((*key, name, *total(name, frozenset())))
    return out


def test_totals_that_depend_on_themselves(spark):
    rules = [("a", "b", 1), ("b", "a", 1), ("top", "mid", 1), ("top", "x", -1), ("mid", "x", 2), ("odd", "twice", 1)]
    stated = spark.createDataFrame([
        figure(1, "x", "5"), figure(2, "twice", "1"), figure(3, "twice", "2"), figure(4, "b", "3", report=2), figure(5, "a", None, report=2),
    ], SCHEMA)
    found = figures.derived_totals(stated, spark.createDataFrame(rules, RULES)).select("report_id", "name", "value", "level").collect()
    assert {tuple(r) for r in found} == {(1, "mid", Decimal(10), 1), (1, "top", Decimal(5), 2), (2, "a", Decimal(3), 1)}


def test_a_past_day_shows_what_was_known(spark):
    rows = spark.createDataFrame([
        figure(1, "a", "1", 1, 1), figure(2, "a", "1", 2, 5), figure(3, "a", "2", 3, 9), figure(4, "a", "1", 4, 20), figure(5, "b", "4", 1, 9),
    ], SCHEMA)
    stretches = figures.figures_as_of(rows)
    assert stretches.count() == 4

    def known(day):
        return {(r["name"], int(r["value"]), r["report_id"]) for r in figures.known_on(stretches, dt.date(2016, 1, day)).collect()}

    assert known(8) == {("a", 1, 1)}
    assert known(9) == known(19) == {("a", 2, 3), ("b", 4, 1)}
    assert known(31) == {("a", 1, 4), ("b", 4, 1)}


def test_renames_need_later_taxonomies_and_half_of_the_companies(spark):
    rows = [figure(1, "old", "9"), figure(2, "new", "9", 2, 5, "2016"), figure(3, "same", "9", 2, 5, "2016"), figure(4, "same", "9")]
    found = figures.concept_crosswalk(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [tuple(r) for r in found] == [("old", "new", 1, 1, 1.0)]
