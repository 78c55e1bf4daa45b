"""Checkpointed streams: a restart resumes without gaps or double counts, and a rerun adds nothing.

The hits and filings are made up for the test.
"""

from __future__ import annotations

import datetime as dt

from ledgerflow.streaming.ingest import (
    FILING_DOCS_SCHEMA,
    PUBLICATIONS_SCHEMA,
    current_facts,
    run_incremental_ingest,
    run_publication_day_counts,
)

XML = ('<xbrl xmlns="http://www.xbrl.org/2003/instance" xmlns:f="http://example.com/f">'
       '<context id="c"><entity><identifier>{cvr}</identifier></entity><period><instant>2015-12-31</instant></period></context>'
       '<f:Assets contextRef="c">{amount}</f:Assets></xbrl>')


def hit(spark, hit_id, published_at, indexed_day):
    return (hit_id, "10000001", published_at, {"start_date": "2015-01-01", "end_date": None}, None,
            dt.datetime(2016, 5, indexed_day))


def write_batch(spark, rows, schema, path):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)


def test_publication_counts_survive_restart(spark, tmp_path):
    src, out, ckpt = tmp_path / "src", str(tmp_path / "out"), str(tmp_path / "ckpt")
    write_batch(spark, [hit(spark, 1, "2016-04-01T10:00:00Z", 1), hit(spark, 2, "2016-04-01T11:00:00+02:00", 1)],
                PUBLICATIONS_SCHEMA, str(src / "a"))
    first = {str(r["published_day"]): r["hits"] for r in run_publication_day_counts(spark, f"{src}/*", out, ckpt).collect()}
    assert first == {"2016-04-01": 2}
    # Hit 1 arrives again, hit 3 arrives weeks late for an old day: counted once, never dropped.
    write_batch(spark, [hit(spark, 1, "2016-04-01T10:00:00Z", 20), hit(spark, 3, "2016-04-01T12:00:00Z", 20),
                        hit(spark, 4, "2016-04-02T00:30:00+02:00", 20)], PUBLICATIONS_SCHEMA, str(src / "b"))
    second = {str(r["published_day"]): r["hits"] for r in run_publication_day_counts(spark, f"{src}/*", out, ckpt).collect()}
    assert second == {"2016-04-01": 3, "2016-04-02": 1}
    again = {str(r["published_day"]): r["hits"] for r in run_publication_day_counts(spark, f"{src}/*", out, ckpt).collect()}
    assert again == second


def doc(doc_id, day, key, path, amount):
    content = bytearray(XML.format(cvr="10000001", amount=amount).encode())
    return (doc_id, path, day, key, "u", 200, dt.datetime.combine(day, dt.time()), content)


def test_incremental_ingest_newest_version_wins(spark, tmp_path):
    src = tmp_path / "src"
    facts, status, ckpt = str(tmp_path / "facts"), str(tmp_path / "status"), str(tmp_path / "ckpt")
    write_batch(spark, [doc(1, dt.date(2016, 4, 2), "k", "/filings/2016-04-02/k.xml", "2"),
                        doc(2, dt.date(2016, 4, 1), "j", "/filings/2016-04-01/j.xml", "5")],
                FILING_DOCS_SCHEMA, str(src / "a"))
    run_incremental_ingest(spark, f"{src}/*", facts, status, ckpt)
    # A newer version of k arrives, and an older one arrives late: only the newest counts.
    write_batch(spark, [doc(3, dt.date(2016, 4, 9), "k", "/filings/2016-04-09/k.xml", "9"),
                        doc(4, dt.date(2016, 3, 1), "k", "/filings/2016-03-01/k.xml", "1")],
                FILING_DOCS_SCHEMA, str(src / "b"))
    run_incremental_ingest(spark, f"{src}/*", facts, status, ckpt)
    stored = spark.read.parquet(facts)
    assert stored.count() == 4
    current = {r["filing_key"]: r["value"] for r in current_facts(stored, spark.read.parquet(status)).collect()}
    assert current == {"k": "9", "j": "5"}
    run_incremental_ingest(spark, f"{src}/*", facts, status, ckpt)
    assert spark.read.parquet(facts).count() == 4
    assert spark.read.parquet(status).count() == 4
