"""End-to-end jobs on small hand-built inputs: reruns add nothing and newer versions win.

The filings, urls and company numbers here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import gzip

from pyspark.sql import functions as F

from ledgerflow.operators import ingest as ing
from ledgerflow.plans import acquire, clean, convert
from ledgerflow.sources import fetch
from ledgerflow.streaming.ingest import FILING_DOCS_SCHEMA, PUBLICATIONS_SCHEMA

DOC = """<xbrli:xbrl xmlns:xbrli="http://www.xbrl.org/2003/instance" xmlns:xlink="http://www.w3.org/1999/xlink" xmlns:f="http://example.com/f">
<link xlink:href="http://t/20151001/entry.xsd"/>
<xbrli:context id="c"><xbrli:entity><xbrli:identifier>{cvr}</xbrli:identifier></xbrli:entity><xbrli:period><xbrli:instant>2015-12-31</xbrli:instant></xbrli:period></xbrli:context>
<xbrli:unit id="u"><xbrli:measure>iso4217:DKK</xbrli:measure></xbrli:unit>
<f:Assets contextRef="c" unitRef="u">{amount}</f:Assets></xbrli:xbrl>"""


def docs_frame(spark, rows):
    return spark.createDataFrame(rows, FILING_DOCS_SCHEMA)


def test_convert_job_rerun_adds_nothing(spark, tmp_path):
    ts = dt.datetime(2016, 4, 1, 12, 0)
    docs = docs_frame(spark, [
        (1, "/filings/2016-04-01/2015-01-0110000001.xml", dt.date(2016, 4, 1), "2015-01-0110000001", "u1", 200, ts,
         bytearray(DOC.format(cvr="10000001", amount="5").encode())),
        (2, "/filings/2016-04-02/2015-01-0110000002.gz", dt.date(2016, 4, 2), "2015-01-0110000002", "u2", 200, ts,
         bytearray(gzip.compress(DOC.format(cvr="10000002", amount="7").encode()))),
        (3, "/filings/2016-04-02/2015-01-0110000003.xml", dt.date(2016, 4, 2), "2015-01-0110000003", "u3", 404, ts, None),
        (4, "/filings/2016-04-02/2015-01-0110000004.xml", dt.date(2016, 4, 2), "2015-01-0110000004", "u4", 200, ts,
         bytearray(b"<broken")),
    ])
    outputs = spark.createDataFrame(
        [("/converted/2016-04-01/2015-01-0110000001.xml.csv", 10, ts)], "path string, length bigint, modified_at timestamp"
    )
    facts, status = str(tmp_path / "facts"), str(tmp_path / "status")
    first = {r["doc_id"]: r["outcome"] for r in convert.convert_filings_job(spark, docs, outputs, facts, status).collect()}
    assert first == {2: "ok", 3: "not_found", 4: "unreadable"}
    assert [r["entity_id"] for r in spark.read.parquet(facts).collect()] == [10000002]
    convert.convert_filings_job(spark, docs, outputs, facts, status)
    assert spark.read.parquet(facts).count() == 1
    assert spark.read.parquet(status).count() == 3
    convert.convert_filings_job(spark, docs, outputs, facts, status, rebuild=True)
    assert spark.read.parquet(facts).count() == 2


def test_a_filing_fetched_late_is_converted_once(spark, tmp_path):
    ts, day, key = dt.datetime(2016, 4, 1, 12, 0), dt.date(2016, 4, 1), "2015-01-0110000001"
    content = bytearray(DOC.format(cvr="10000001", amount="5").encode())
    missing = docs_frame(spark, [(1, f"/filings/{day}/{key}.xml", day, key, "u1", 404, ts, None)])
    fetched = docs_frame(spark, [(1, f"/filings/{day}/{key}.xml", day, key, "u1", 200, ts, content)])
    outputs = spark.createDataFrame([], "path string, length bigint, modified_at timestamp")
    facts, status = str(tmp_path / "facts"), str(tmp_path / "status")
    for docs in (missing, missing.unionByName(fetched), missing.unionByName(fetched)):
        convert.convert_filings_job(spark, docs, outputs, facts, status)
        assert spark.read.parquet(status).where("outcome = 'not_found'").count() == 1
    assert spark.read.parquet(facts).count() == 1
    # A run that stopped between its two writes left facts without a status row.
    convert.convert_filings_job(spark, fetched, outputs, facts, str(tmp_path / "new-status"))
    assert spark.read.parquet(facts).count() == 1


def test_gzipped_bytes_name_the_file_whatever_the_url(spark, tmp_path):
    packed = tmp_path / "a.xml"
    packed.write_bytes(gzip.compress(DOC.format(cvr="10000001", amount="1").encode()))
    urls = [f"file://{packed}", "http://host:abc/x.xml", None]
    manifest = spark.createDataFrame([(dt.date(2016, 4, 1), f"k{i}", url) for i, url in enumerate(urls)],
                                     "published_day date, filing_key string, url string")
    got = {r["filing_key"]: (r["path"], r["status"]) for r in fetch.as_filing_docs(fetch.fetch_documents(manifest)).collect()}
    assert got == {"k0": ("/filings/2016-04-01/k0.gz", 200), "k1": ("/filings/2016-04-01/k1.xml", None),
                   "k2": ("/filings/2016-04-01/k2.xml", None)}


def test_acquire_job_fetches_file_urls_once(spark, tmp_path):
    good = tmp_path / "a.xml"
    good.write_text(DOC.format(cvr="10000001", amount="1"))
    missing = tmp_path / "missing.xml"
    docs = [{"mime_type": "application/pdf", "url": "file:///nope.pdf"},
            {"mime_type": "application/xml", "url": f"file://{good}"}]
    pubs = spark.createDataFrame([
        (1, "10000001", "2016-04-01T08:00:00+02:00", {"start_date": "2015-01-01", "end_date": None}, docs, dt.datetime(2016, 4, 1)),
        (1, "10000001", "2016-04-01T08:00:00+02:00", {"start_date": "2015-01-01", "end_date": None}, docs, dt.datetime(2016, 4, 1)),
        (2, "10000002", "2016-04-01T09:00:00Z", {"start_date": "2015-01-01", "end_date": None},
         [{"mime_type": "application/xml", "url": f"file://{missing}"}], dt.datetime(2016, 4, 1)),
        (3, "10000003", "2016-04-02T09:00:00Z", {"start_date": "2015-01-01", "end_date": None}, None, dt.datetime(2016, 4, 2)),
        (4, "10000004", "2016-05-02T09:00:00Z", {"start_date": "2015-01-01", "end_date": None},
         [{"mime_type": "application/xml", "url": f"file://{good}"}], dt.datetime(2016, 5, 2)),
    ], PUBLICATIONS_SCHEMA)
    store = str(tmp_path / "store")
    counts = {str(r["published_day"]): r for r in acquire.acquire_job(
        spark, pubs, store, dt.date(2016, 4, 1), dt.date(2016, 5, 1), partitions=2).collect()}
    stored = spark.read.parquet(store)
    assert stored.count() == 2
    assert stored.where("content IS NOT NULL").select("filing_key").first()[0] == "2015-01-0110000001"
    assert counts["2016-04-01"]["collected"] == 1 and counts["2016-04-01"]["failed"] == 1
    assert counts["2016-04-02"]["pending"] == 1
    acquire.acquire_job(spark, pubs, store, dt.date(2016, 4, 1), dt.date(2016, 5, 1))
    assert spark.read.parquet(store).where("content IS NOT NULL").count() == 1


def test_merge_batch_is_idempotent_and_order_free(spark):
    cols = "file string, line bigint, name string, context_ref string, unit_ref string, start string, end_instant string, value string"
    old = spark.createDataFrame([
        ("/converted/2016-01-01/2015-01-01A.xml.csv", 2, "x", "A", None, None, None, "1"),
        ("/converted/2016-01-01/2015-01-01A.xml.csv", 3, "y", "A", None, None, None, "2"),
        ("/converted/2016-01-01/2015-01-01B.xml.csv", 2, "x", "B", None, None, None, "3"),
    ], cols)
    new = spark.createDataFrame([("/converted/2016-02-01/2015-01-01A.xml.csv", 2, "x", "A", None, None, None, "9")], cols)
    stored = ing.upsert_current_facts(old)
    once = ing.merge_batch(stored, new)
    twice = ing.merge_batch(once, new)
    late = ing.merge_batch(ing.upsert_current_facts(new), old)

    def rows(df):
        return sorted((r["filing_key"], r["file"], r["line"], r["value"]) for r in df.collect())

    assert rows(once) == rows(twice) == rows(late)
    assert {(r["filing_key"], r["change"]) for r in once.collect()} == {("2015-01-01A", "replaced"), ("2015-01-01B", "kept")}
    # A corrected copy of a stored file replaces all its rows.
    corrected = spark.createDataFrame([("/converted/2016-01-01/2015-01-01A.xml.csv", 2, "x", "A", None, None, None, "7")], cols)
    assert [r["value"] for r in ing.merge_batch(stored, corrected).where("filing_key = '2015-01-01A'").collect()] == ["7"]
    assert rows(once) == [
        ("2015-01-01A", "/converted/2016-02-01/2015-01-01A.xml.csv", 2, "9"),
        ("2015-01-01B", "/converted/2016-01-01/2015-01-01B.xml.csv", 2, "3"),
    ]


def test_merging_a_short_batch_does_not_shuffle_the_stored_facts(spark, tmp_path):
    rows = spark.range(2000).select(
        F.format_string("/converted/2016-01-01/2015-01-01%d.xml.csv", F.col("id") % 100).alias("file"), F.col("id").alias("line"),
        *(F.lit("x").alias(c) for c in ("name", "context_ref", "unit_ref", "start", "end_instant", "value")))
    ing.upsert_current_facts(rows).write.parquet(str(tmp_path / "stored"))
    batch = rows.where("line % 100 = 7").withColumn("file", F.replace("file", F.lit("2016-01-01"), F.lit("2016-02-01")))
    merged = ing.merge_batch(spark.read.parquet(str(tmp_path / "stored")), batch)
    assert "SortMergeJoin" not in merged._jdf.queryExecution().executedPlan().toString()
    assert {r["change"]: r["count"] for r in merged.groupBy("change").count().collect()} == {"kept": 1980, "replaced": 20}


def test_clean_fact_files_job(spark, tmp_path):
    folder = tmp_path / "converted" / "2016-04-01"
    folder.mkdir(parents=True)
    header = "Name|Dec|Prec|Lang|unitRef|contextRef|EntityIdentifier|Start|End_Instant|Value|Dimensions\n"
    big = "x" * 120
    rows = [
        '"fsa:Note"|""|""|"da"|""|"1"|"1000 0001"|"2015-01-01"|"2015-12-31"|"<p>Grøn\r\ndrift</p>"|"[\'a:X\']"\n',
        f'"fsa:Big"|"0"|""|""|"iso4217:DKK"|"1"|"10000001"|""|"2015-12-31"|"{big}"|""\n',
    ]
    (folder / "2015-01-0110000001.xml.csv").write_text(header + "".join(rows), encoding="utf-8")
    out = str(tmp_path / "facts")
    findings = clean.clean_fact_files_job(spark, str(tmp_path), out, rebuild=True, cell_limit=100).collect()
    assert [(r["file"], r["large_cells"]) for r in findings] == [("/converted/2016-04-01/2015-01-0110000001.xml.csv", 1)]
    facts = {r["name"]: r for r in spark.read.parquet(out).collect()}
    assert facts["fsa:Note"]["value"] == "Gr&#248;ndrift"
    assert facts["fsa:Note"]["entity_id"] == 10000001 and facts["fsa:Note"]["dimensions"] == ["a:X"]
    assert facts["fsa:Big"]["unit"] == "DKK" and facts["fsa:Note"]["line"] == 2


def test_presence_counts_option(spark):
    from ledgerflow.operators import accounts

    cols = ("file string, line bigint, name string, entity_identifier string, value string")
    df = spark.createDataFrame([
        ("/c/2016-01-01/a.xml.csv", 2, "x", "1", "a"), ("/c/2016-01-01/a.xml.csv", 3, "x", "1", None),
        ("/c/2016-01-01/a.xml.csv", 3, "x", "1", None), ("/c/2016-01-01/b.xml.csv", 2, "y", "2", "b"),
    ], cols)
    for extra in ["unit_ref", "start", "end_instant"]:
        df = df.withColumn(extra, df["value"].substr(0, 0).cast("string"))
    flags = {(r["entity_id"], r["name"]): r["present"] for r in accounts.pivot_presence(df).collect()}
    counts = {(r["entity_id"], r["name"]): r["present"] for r in accounts.pivot_presence(df, counts=True).collect()}
    assert flags == {(1, "x"): 1, (1, "y"): 0, (2, "x"): 0, (2, "y"): 1}
    assert counts == {(1, "x"): 2, (1, "y"): 0, (2, "x"): 0, (2, "y"): 1}


def test_dominant_taxonomy_reads_only_list_files(spark, tmp_path):
    lists = tmp_path / "lists" / "2016-04-01"
    lists.mkdir(parents=True)
    (lists / "b1-taxlist.csv").write_text(
        "/xml/2016-04-01/2015-01-0110000001.xml;20151001 \n/xml/2016-04-01/2015-01-0110000002.xml;20151001\n"
        "/xml/2016-04-01/2015-01-0110000003.xml;20130401\n")
    (lists / "notes.csv").write_text("/xml/2016-04-01/2015-01-0110000003.xml;20130401\n" * 5)
    facts = spark.createDataFrame(
        [(f"/converted/2016-04-01/2015-01-011000000{k}.xml.csv", 2) for k in "123"], "file string, line bigint")
    files, counts = acquire.dominant_taxonomy_job(spark, facts, str(tmp_path / "lists"))
    assert sorted(r["file"] for r in files.collect()) == ["2015-01-0110000001.xml.csv", "2015-01-0110000002.xml.csv"]
    assert {r["taxonomy"]: r["joined_rows"] for r in counts.collect()} == {"20151001": 2, "20130401": 1}


def test_status_is_appended_on_every_run(spark, tmp_path):
    ts = dt.datetime(2016, 4, 1)
    docs = docs_frame(spark, [
        (1, "/filings/2016-04-01/a.xml", dt.date(2016, 4, 1), "a", "u", 200, ts, bytearray(DOC.format(cvr="1", amount="1").encode())),
        (2, "/filings/2016-04-01/b.xml", dt.date(2016, 4, 1), "b", "u", 404, ts, None),
    ])
    path = str(tmp_path / "status")
    convert.record_filing_status(spark, docs, path)
    table = convert.record_filing_status(spark, docs, path)
    assert sorted((r["doc_id"], r["outcome"]) for r in table.collect()) == [
        (1, "ok"), (1, "ok"), (2, "not_found"), (2, "not_found")]


def test_command_line_runs_a_job(spark, data_dir, tmp_path, capsys):
    import os

    from ledgerflow.__main__ import main

    assert main(["list"]) == 0
    listed = capsys.readouterr().out
    assert "pivot_accounts\t" in listed and "latest_filing\t" in listed
    out = str(tmp_path / "latest")
    assert main(["run", "latest_filing", os.path.join(data_dir, "sf0.001"), out]) == 0
    assert spark.read.parquet(out).count() == acquire.ing.latest_filing(
        spark.read.parquet(os.path.join(data_dir, "sf0.001", "filing_docs.parquet"))).count()
