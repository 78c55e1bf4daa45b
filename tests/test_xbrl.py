"""The filing shredder on hand-written instance documents.

Every document here is made up for the test: company numbers, periods and
amounts are invented.
"""

from __future__ import annotations

import datetime as dt
import gzip

import pytest

from ledgerflow.operators import taxonomy as tax
from ledgerflow.operators import xbrl

FILING = """<x:xbrl xmlns:x="http://www.xbrl.org/2003/instance"
        xmlns:link="http://www.xbrl.org/2003/linkbase"
        xmlns:xlink="http://www.w3.org/1999/xlink"
        xmlns:xsi="http://www.w3.org/2001/XMLSchema-instance"
        xmlns:xbrldi="http://xbrl.org/2006/xbrldi"
        xmlns:iso4217="http://www.xbrl.org/2003/iso4217"
        xmlns:fsa="http://example.com/fsa">
  <link:schemaRef xlink:type="simple" xlink:href="http://example.com/tax/20151001/entry.xsd"/>
  <x:context id="c1">
    <x:entity><x:identifier scheme="http://example.com/id">10000001</x:identifier></x:entity>
    <x:period><x:startDate>2015-01-01</x:startDate><x:endDate>2015-12-31</x:endDate></x:period>
  </x:context>
  <x:context id="c2">
    <x:entity><x:identifier scheme="http://example.com/id">10000001</x:identifier></x:entity>
    <x:period><x:instant>2015-12-31</x:instant></x:period>
    <x:scenario>
      <xbrldi:explicitMember dimension="fsa:ClassAxis">fsa:ShareMember</xbrldi:explicitMember>
    </x:scenario>
  </x:context>
  <x:unit id="u1"><x:measure>iso4217:DKK</x:measure></x:unit>
  <fsa:Revenue contextRef="c1" unitRef="u1" decimals="0">1200</fsa:Revenue>
  <fsa:ProfitLoss contextRef="c1" unitRef="u1" xsi:nil="true"/>
  <fsa:Equity contextRef="c2" unitRef="u1" decimals="INF">-50.25</fsa:Equity>
  <fsa:Note contextRef="c1" xml:lang="da">&lt;p&gt;Grøn drift&lt;/p&gt;</fsa:Note>
</x:xbrl>
"""

DEFAULT_NS = """<xbrl xmlns="http://www.xbrl.org/2003/instance" xmlns:f="http://example.com/fsa"><context id="k"><entity><identifier scheme="s">1000 0002</identifier></entity><period><instant>2016-12-31</instant></period></context><unit id="u1"><measure>iso4217:EUR</measure></unit><unit id="r"><divide><unitNumerator><measure>iso4217:EUR</measure></unitNumerator><unitDenominator><measure>xbrli:shares</measure></unitDenominator></divide></unit><f:Assets contextRef="k" unitRef="u1">7</f:Assets><f:Ratio contextRef="k" unitRef="r">0.5</f:Ratio><f:Lost contextRef="k" unitRef="u9">1</f:Lost><f:Orphan contextRef="nope">2</f:Orphan></xbrl>"""

DOCTYPE = """<?xml version="1.0"?><!DOCTYPE x [<!ENTITY a "b">]><xbrl xmlns="http://www.xbrl.org/2003/instance"/>"""


@pytest.fixture(scope="module")
def docs(spark):
    rows = [
        (1, "/filings/2016-04-01/2015-01-0110000001.xml", bytearray(FILING.encode())),
        (2, "/filings/2017-04-01/2016-01-0110000002.gz", bytearray(gzip.compress(DEFAULT_NS.encode()))),
        (3, "/filings/2017-04-01/truncated.xml", bytearray(FILING[:400].encode())),
        (4, "/filings/2017-04-01/doctype.xml", bytearray(DOCTYPE.encode())),
        (5, "/filings/2017-04-01/missing.xml", None),
        (6, "/filings/2017-04-01/badzip.gz", bytearray(b"not gzip")),
    ]
    return spark.createDataFrame(rows, "doc_id bigint, path string, content binary")


@pytest.fixture(scope="module")
def shredded(docs):
    return xbrl.shred_documents(docs).cache()


def test_facts_of_the_sample_filing(shredded):
    rows = xbrl.converted_facts(shredded).where("doc_id = 1").orderBy("ordinal").collect()
    assert [r["name"] for r in rows] == ["fsa:Revenue", "fsa:ProfitLoss", "fsa:Equity", "fsa:Note"]
    assert {r["entity_id"] for r in rows} == {10000001}
    assert [r["unit"] for r in rows] == ["DKK", "DKK", "DKK", None]
    assert [r["decimals"] for r in rows] == ["0", None, "INF", None]
    assert [r["lang"] for r in rows] == [None, None, None, "da"]
    assert rows[0]["period_start"] == dt.date(2015, 1, 1)
    assert rows[2]["period_start"] is None and rows[2]["period_end"] == dt.date(2015, 12, 31)
    assert rows[1]["value"] is None
    assert rows[2]["value"] == "-50.25"
    assert rows[2]["dimensions"] == ["fsa:ClassAxis", "fsa:ShareMember"]
    assert rows[0]["dimensions"] == []
    # The escaped tags decode to real tags, which the cleaning then strips.
    assert rows[3]["value"] == "Gr&#248;n drift"


def test_raw_facts_keep_text_and_nil(shredded):
    rows = xbrl.extract_facts(shredded).where("doc_id = 1").orderBy("ordinal").collect()
    assert rows[3]["value"] == "<p>Grøn drift</p>"
    assert rows[1]["is_nil"] and rows[1]["value"] is None
    assert rows[0]["value"] == "1200" and not rows[0]["is_nil"]


def test_default_namespace_gzip_ratio_and_undefined_ids(shredded):
    units = {r["unit_id"]: r["measure"] for r in xbrl.extract_units(shredded).where("doc_id = 2").collect()}
    assert units == {"u1": "iso4217:EUR", "r": "iso4217:EUR"}
    ctx = xbrl.extract_contexts(shredded).where("doc_id = 2").first()
    assert ctx["identifier"] == "1000 0002" and ctx["period_end"] == dt.date(2016, 12, 31)
    facts = {r["name"]: r for r in xbrl.converted_facts(shredded).where("doc_id = 2").collect()}
    assert facts["f:Assets"]["unit"] == "EUR" and facts["f:Assets"]["entity_id"] == 10000002
    assert facts["f:Lost"]["unit"] is None
    assert facts["f:Orphan"]["entity_id"] is None and facts["f:Orphan"]["dimensions"] == []


def test_units_do_not_leak_between_documents(shredded):
    units = {(r["doc_id"], r["unit_ref"]): r["unit"] for r in xbrl.resolve_units(shredded).collect()}
    assert units[(1, "u1")] == "iso4217:DKK"
    assert units[(2, "u1")] == "iso4217:EUR"


def test_filing_status(shredded):
    status = {r["doc_id"]: (r["outcome"], r["n_facts"], r["n_unresolved"])
              for r in xbrl.filing_status(shredded).collect()}
    assert status == {
        1: ("ok", 4, 0),
        2: ("unresolved", 4, 2),
        3: ("unreadable", 0, 0),
        4: ("unreadable", 0, 0),
        5: ("not_found", 0, 0),
        6: ("unreadable", 0, 0),
    }


def test_unreadable_documents_give_no_rows(shredded):
    ids = {r["doc_id"] for r in xbrl.extract_facts(shredded).select("doc_id").distinct().collect()}
    assert ids == {1, 2}


def test_schema_links_and_relinking(spark):
    texts = spark.createDataFrame(
        [
            (1, dt.date(2016, 4, 1), 'a <link:schemaRef xlink:href="http://t/20151001/entry.xsd"/> b'),
            (2, dt.date(2016, 4, 1), "<r xlink:href='http://t/20141220/ifrs/full.xsd'/>"),
            (3, dt.date(2016, 4, 1), '<r xlink:href="http://t/20990101/x.xsd"/><r xlink:href="http://t/nover.xsd"/>'),
            (4, dt.date(2016, 4, 1), "no links"),
        ],
        "doc_id bigint, published_day date, text string",
    )
    catalogue = spark.createDataFrame(
        [("20151001", "/XBRL20151001", False), ("20141220", "/XBRL20141220_IFRS", True)],
        "taxonomy string, folder string, is_ifrs boolean",
    )
    links = {(r["doc_id"], r["link_no"]): r for r in tax.detect_taxonomy(texts).collect()}
    assert links[(1, 1)]["version"] == "20151001" and not links[(1, 1)]["is_ifrs"]
    assert links[(2, 1)]["is_ifrs"] and links[(2, 1)]["from_version"] == "20141220/ifrs/full.xsd"
    assert links[(3, 2)]["version"] is None
    assert (4, 1) not in links
    rewritten = {r["doc_id"]: r for r in tax.rewrite_schema_refs(texts, catalogue, "/tax").collect()}
    assert rewritten[1]["text"] == 'a <link:schemaRef xlink:href="/tax/XBRL20151001/20151001/entry.xsd"/> b'
    assert rewritten[2]["text"] == "<r xlink:href='/tax/XBRL20141220_IFRS/20141220/ifrs/full.xsd'/>"
    assert not rewritten[3]["changed"] and rewritten[3]["text"] == texts.where("doc_id = 3").first()["text"]
    relinked = {r["doc_id"]: r for r in tax.relink_taxonomy(texts, catalogue, "/tax", keep_text=True).collect()}
    assert relinked[1]["known"] and relinked[1]["local_href"] == "/tax/XBRL20151001/20151001/entry.xsd"
    assert relinked[1]["text"] == rewritten[1]["text"]
    assert not relinked[3]["known"] and relinked[3]["version"] == "20990101" and relinked[3]["local_href"] is None
    assert relinked[4]["href"] is None and not relinked[4]["known"]


def test_links_are_found_in_a_large_catalogue(spark):
    versions = [(str(20000000 + i), f"local{i}") for i in range(12_000)]
    catalogue = spark.createDataFrame([*versions, versions[5], (None, "none")], "taxonomy string, folder string")
    known, unknown = 'a <l xlink:href="http://h/20000005/ifrs/e.xsd"/> z', 'a <l xlink:href="http://h/30000000/e.xsd"/>'
    texts = spark.createDataFrame([(1, None, known), (2, None, unknown), (3, None, "")], "doc_id long, published_day date, text string")
    moved = 'a <l xlink:href="/t/local5/20000005/ifrs/e.xsd"/> z'
    rewritten = {tuple(r) for r in tax.rewrite_schema_refs(texts, catalogue, "/t/").collect()}
    assert rewritten == {(1, moved, True), (2, unknown, False), (3, "", False)}
    relinked = {(r["doc_id"], r["known"], r["text"]) for r in tax.relink_taxonomy(texts, catalogue, "/t/", keep_text=True).collect()}
    assert relinked == {(1, True, moved), (2, False, unknown), (3, False, "")}


def test_nested_facts_keep_all_their_text():
    from ledgerflow.operators.xbrl import shred_bytes

    doc = (b'<x:xbrl xmlns:x="http://www.xbrl.org/2003/instance" xmlns:f="http://example.com/f">'
           b'<f:Tuple contextRef="c">a<f:Inner contextRef="c">b</f:Inner>c</f:Tuple>'
           b'<f:Group><f:Deep contextRef="c" xml:lang="en">d</f:Deep></f:Group></x:xbrl>')
    facts = shred_bytes("/filings/2016-01-01/t.xml", doc)["facts"]
    assert [(f["name"], f["value"], f["lang"]) for f in facts] == [
        ("f:Tuple", "abc", None), ("f:Inner", "b", None), ("f:Deep", "d", "en"),
    ]


def test_unresolved_references_name_the_missing_side(shredded):
    rows = {r["name"]: r["missing"] for r in xbrl.unresolved_references(shredded).collect()}
    assert rows == {"f:Lost": "unit", "f:Orphan": "context"}
