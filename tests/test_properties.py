"""Order and repeat independence of the pivot and the newest-version choice.

Rows are generated: company numbers, concepts and values are made up.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerflow.operators import accounts, ingest

FACT_COLS = ("file string, line bigint, name string, dec string, prec string, lang string, unit_ref string, "
             "context_ref string, entity_identifier string, start string, end_instant string, value string, "
             "dimensions string, overflow string")

values = st.one_of(st.none(), st.text(alphabet="09 ab\t", max_size=4))
fact = st.tuples(st.sampled_from(["10000001", "1000 0002", "DK-unknown", None]),
                 st.sampled_from(["fsa:A", "fsa:B", "fsa:a"]), values)


def frame(spark, rows):
    full = [(f"/converted/2016-01-01/f{i % 3}.xml.csv", i + 2, n, None, None, None, None, "c", e, None, None, v, None, None)
            for i, (e, n, v) in enumerate(rows)]
    return spark.createDataFrame(full, FACT_COLS)


def cells(df):
    return sorted((r["entity_id"], r["name"], r["value"]) for r in df.collect())


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(fact, min_size=1, max_size=12), st.randoms())
def test_pivot_ignores_order_and_repeats(spark, rows, rnd):
    base = frame(spark, rows)
    shuffled = list(rows)
    rnd.shuffle(shuffled)
    # The shuffled copy keeps every original line and repeats each as a second pick-up would.
    repeated = base.unionByName(base).orderBy("value")
    assert cells(accounts.pivot_accounts(base)) == cells(accounts.pivot_accounts(repeated))
    assert cells(accounts.pivot_accounts_mode(base)) == cells(accounts.pivot_accounts_mode(repeated))
    assert cells(accounts.pivot_accounts(base)) == cells(accounts.pivot_accounts(frame(spark, shuffled)))


versions = st.lists(st.tuples(st.sampled_from(["k1", "k2"]), st.integers(1, 5), st.sampled_from(["a", "b", "c"])),
                    min_size=1, max_size=8)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(versions, st.randoms())
def test_latest_filing_ignores_order(spark, rows, rnd):
    docs = [(i, f"/filings/2016-04-0{d}/{key}-{suffix}.xml", dt.date(2016, 4, d), key, bytearray(b"x"))
            for i, (key, d, suffix) in enumerate(rows)]
    schema = "doc_id bigint, path string, published_day date, filing_key string, content binary"
    shuffled = list(docs)
    rnd.shuffle(shuffled)

    def latest(rows_):
        return sorted(tuple(r) for r in ingest.latest_filing(spark.createDataFrame(rows_, schema)).collect())

    got = latest(docs)
    assert got == latest(shuffled)
    for key, doc_id, day, n in got:
        mine = [d for d in docs if d[3] == key]
        best = max(mine, key=lambda d: (d[2], d[1], d[0]))
        assert (doc_id, day, n) == (best[0], best[2], len(mine))
