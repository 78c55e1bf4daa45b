"""Figures taken from stored filings, and the series and benchmarks made of them."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerflow.operators import figures
from tests.test_figures import SCHEMA

LINK = "http://made.up/20140701/entry.xsd"


def report(prefix: str, facts: str) -> bytes:
    """A made-up report in DKK whose facts are written with ``prefix``."""
    return (f'<x:xbrl xmlns:x="http://www.xbrl.org/2003/instance" xmlns:{prefix}="http://made.up/fsa" '
            f'xmlns:xlink="http://www.w3.org/1999/xlink" xmlns:xsi="http://www.w3.org/2001/XMLSchema-instance">'
            f'<schemaRef xlink:href="{LINK}"/><x:context id="c"><x:entity><x:identifier scheme="s">1000 0001</x:identifier></x:entity>'
            f'<x:period><x:instant>2015-12-31</x:instant></x:period></x:context>'
            f'<x:unit id="u"><x:measure>iso4217:DKK</x:measure></x:unit>{facts}</x:xbrl>').encode()


def test_renames_are_followed_to_the_last_name(spark):
    pairs = [(f"n{i}", f"n{i + 1}") for i in range(6)] + [("a", "b")]
    found = figures.latest_names(spark.createDataFrame(pairs, "old_name string, new_name string")).collect()
    assert {tuple(r) for r in found} == {(f"n{i}", "n6") for i in range(6)} | {("a", "b")}


def test_benchmarks_of_no_figures_are_empty(spark):
    assert figures.peer_benchmarks(figures.account_series(spark.createDataFrame([], SCHEMA))).isEmpty()
