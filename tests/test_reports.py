"""Accounts from stored filings, recoded archives, restated figures and company segments."""

from __future__ import annotations

import datetime as dt
import gzip
import os
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest

from ledgerflow.operators import history, xbrl
from ledgerflow.operators.segments import company_segments
from ledgerflow.operators.validate import validate_calculations
from ledgerflow.plans import convert

DOC_SCHEMA = "doc_id long, path string, published_day date, filing_key string, content binary"
FACT_SCHEMA = ("file string, line long, name string, dec string, prec string, lang string, unit_ref string, context_ref string, "
               "entity_identifier string, start string, end_instant string, value string, dimensions string, overflow string")


def instance(prefix: str, facts: str, company: str = "10000001") -> bytes:
    """A made-up report whose facts are written with ``prefix``."""
    return (f'<x:xbrl xmlns:x="http://www.xbrl.org/2003/instance" xmlns:{prefix}="http://made.up/gaap">'
            f'<x:context id="c"><x:entity><x:identifier scheme="s">{company}</x:identifier></x:entity>'
            f'<x:period><x:instant>2015-12-31</x:instant></x:period></x:context>{facts}</x:xbrl>').encode()


def stored(spark, *documents):
    rows = [(i, f"/filings/{day}/{key}.xml", dt.date.fromisoformat(day), key, content)
            for i, (day, key, content) in enumerate(documents)]
    return spark.createDataFrame(rows, DOC_SCHEMA)


@pytest.fixture(scope="module")
def filings(spark):
    return stored(
        spark,
        # The second version replaces the first; the third can't be read and hides nothing.
        ("2016-01-01", "a", instance("f", '<f:Old contextRef="c">1</f:Old>')),
        ("2016-02-01", "a", instance("g", '<g:Assets contextRef="c">9</g:Assets><g:Assets contextRef="c">10</g:Assets>')),
        ("2016-03-01", "a", b"<broken"),
        ("2016-01-01", "b", instance("h", '<h:Assets contextRef="c">8</h:Assets><h:Note contextRef="c">a  b</h:Note>')),
        ("2016-01-01", "c", instance("h", '<h:Assets contextRef="c">7</h:Assets>', "nobody")),
        ("2016-01-01", "d", None),
    )


DECLARED = '<?xml version="1.0" encoding="{}"?>\r\n<a>æ &#248; €</a'


def fact(file, dec, value, name="f:Assets", unit="DKK", dimensions="[]", line=2):
    return (file, line, name, dec, None, None, unit, "c", "10 000 001", "", "2015-12-31", value, dimensions, None)


def _restated_in_python(rows):
    """Restatements by plain decimal arithmetic."""
    def rounded(value, places):
        if places is None:
            return value
        return value.quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP) if places < 6 else value

    figures = defaultdict(lambda: defaultdict(set))
    for r in rows:
        compact = (r["entity_identifier"] or "").replace(" ", "")
        sign, digits = compact[:1] in "+-" and compact[:1], compact.lstrip("+-")
        value = r["value"] or ""
        whole, _, part = value.removeprefix("-").partition(".")
        plain = whole.isascii() and whole.isdigit() and ("." not in value or part.isascii() and part.isdigit())
        if digits.isascii() and digits.isdigit() and r["dimensions"] in (None, "", "[]") and plain and len(part.rstrip("0")) <= 6:
            try:
                places = int(r["dec"])
            except (TypeError, ValueError):
                places = None
            key = (int((sign or "") + digits), r["name"], r["unit_ref"] or "", r["start"] or "", r["end_instant"] or "")
            figures[key][(r["file"].split("/")[2], r["file"])].add((Decimal(value), places))
    out = set()
    for key, files in figures.items():
        stated = []
        for (_, file), values in sorted(files.items()):
            if len({v for v, _ in values}) == 1:
                stated.append((file, next(iter(values))[0], min((p for _, p in values if p is not None), default=None)))
        for (old_file, old, p), (file, new, q) in zip(stated, stated[1:]):
            places = min((x for x in (p, q) if x is not None), default=None)
            if rounded(old, places) != rounded(new, places):
                out.add((*key, file, new, old_file, old))
    return out


def test_restatements_are_compared_at_the_coarser_precision(spark):
    def file(day):
        return f"/converted/2016-01-0{day}/x.xml.csv"

    rows = spark.createDataFrame([
        fact(file(1), "0", "1499"), fact(file(2), "-3", "1000"), fact(file(3), "INF", "1600"),
        fact(file(4), "0", "5"), fact(file(4), "0", "6", line=3), fact(file(5), None, "1600.0")], FACT_SCHEMA)
    found = history.restated_figures(rows).select("file", "value", "earlier_file", "earlier_value").collect()
    assert [tuple(r) for r in found] == [(file(3), Decimal(1600), file(2), Decimal(1000))]


def test_one_huge_total_does_not_hide_other_findings(spark):
    huge = "9" * 32
    rows = [fact("a", "0", "1", "f:Total"), *(fact("a", "0", huge, f"f:Part{i}", line=3 + i) for i in range(3)),
            fact("b", "0", "3", "f:Total"), fact("b", "0", "1", "f:Part0", line=3)]
    rules = spark.createDataFrame([("f:Total", f"f:Part{i}", 1) for i in range(3)], "parent string, child string, weight int")
    found = validate_calculations(spark.createDataFrame(rows, FACT_SCHEMA), rules).select("file", "computed").collect()
    assert {tuple(r) for r in found} == {("a", None), ("b", Decimal(1))}


def test_a_repeated_fetch_gives_one_status_row(spark, tmp_path):
    content = instance("f", '<f:Assets contextRef="c">1</f:Assets>')
    docs = spark.createDataFrame([(1, "/f/2016-01-01/a.xml", dt.date(2016, 1, 1), "a", None),
                                  (1, "/f/2016-01-01/a.xml", dt.date(2016, 1, 1), "a", content),
                                  (2, "/f/2016-01-01/b.xml", dt.date(2016, 1, 1), "b", None)], DOC_SCHEMA)
    outputs = spark.createDataFrame([], "path string")
    convert.convert_filings_job(spark, docs, outputs, f"{tmp_path}/facts", f"{tmp_path}/status")
    status = spark.read.parquet(f"{tmp_path}/status").select("doc_id", "outcome").collect()
    assert sorted(map(tuple, status)) == [(1, "ok"), (2, "not_found")]


def _best_cost(vectors: np.ndarray, k: int) -> float:
    """The lowest cost of ten converged runs of plain k-means from random starts."""
    costs = []
    for seed in range(10):
        means = vectors[np.random.default_rng(seed).choice(len(vectors), k, replace=False)]
        while True:
            away = ((vectors[:, None] - means) ** 2).sum(axis=2)
            own = away.argmin(axis=1)
            new = np.array([vectors[own == i].mean(axis=0) if (own == i).any() else means[i] for i in range(k)])
            if np.allclose(new, means):
                break
            means = new
        costs.append(away.min(axis=1).sum())
    return min(costs)


def test_segments_are_as_tight_as_the_best_of_ten_runs(spark, data_dir):
    facts = spark.read.parquet(os.path.join(data_dir, "sf0.01", "fact_rows.parquet"))
    found = {r["entity_id"]: r for r in company_segments(facts).collect()}
    concepts = defaultdict(set)
    for r in facts.select("entity_identifier", "name").distinct().collect():
        compact = (r[0] or "").replace(" ", "")
        if compact.isdigit():
            concepts[int(compact)].add(r[1])
    names = sorted(set().union(*concepts.values()))
    companies = sorted(concepts)
    vectors = np.array([[name in concepts[c] for name in names] for c in companies], float)
    segment = np.array([found[c]["segment"] for c in companies])
    assert set(found) == set(companies) and set(segment) == set(range(8))
    means = np.array([vectors[segment == i].mean(axis=0) for i in range(8)])
    away = np.sqrt(((vectors[:, None] - means) ** 2).sum(axis=2))
    own = away[np.arange(len(companies)), segment]
    assert np.allclose(own, [found[c]["distance"] for c in companies])
    assert (own <= away.min(axis=1) + 1e-9).mean() >= 0.95
    assert (own ** 2).sum() <= 1.05 * _best_cost(vectors, 8)


def test_fewer_different_companies_than_segments(spark):
    rows = [(*fact("a", "0", "1", name)[:8], company, *fact("a", "0", "1")[9:])
            for company, names in (("1", "ab"), ("2", "ab"), ("3", "c")) for name in names]
    found = {r["entity_id"]: r for r in company_segments(spark.createDataFrame(rows, FACT_SCHEMA)).collect()}
    assert found[1]["segment"] == found[2]["segment"] != found[3]["segment"]
    assert {r["distance"] for r in found.values()} == {0.0}
    assert company_segments(spark.createDataFrame([], FACT_SCHEMA)).count() == 0
