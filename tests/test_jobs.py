"""Jobs without reference SQL, checked against brute-force Python, exact round trips or bounds."""

from __future__ import annotations

import datetime as dt
import gzip
import os
import re
import xml.etree.ElementTree as ET
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import validate
from ledgerflow.plans import analyse, clean, convert
from tests.oracle import normalize

SCALES = ["sf0.01", "odd"]


def root_of(data_dir, scale):
    path = os.path.join(data_dir, scale)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_dir.rstrip("/")), scale)
    return path


def table(root, name):
    return pd.read_parquet(os.path.join(root, f"{name}.parquet"))


def distinct_facts(root):
    return table(root, "fact_rows").drop_duplicates(["file", "line"])


# Plain-Python statements of the typing rules, written independently of the Spark expressions.
def py_classify(v):
    if v is None:
        return "null", None
    rest = "".join(ch for ch in v if not ch.isspace())
    if rest in ("", "none"):
        return "null", None
    if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", rest):
        try:
            dt.date.fromisoformat(rest)
            return "date", None
        except ValueError:
            pass
    if rest.lower() in ("true", "false"):
        return "boolean", None
    digits = rest.replace(".", "")
    if re.fullmatch(r"[+-]?[0-9]+(,[0-9]+)?", digits):
        try:
            n = Decimal(digits.replace(",", ".")).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
        except InvalidOperation:
            n = None
        if n is not None and len(str(abs(n)).split(".")[0]) <= 32:
            return ("int" if n == n.to_integral_value() else "float"), n
    return "text", None


def py_pivot(root):
    facts = table(root, "fact_rows")
    ids = facts.entity_identifier.fillna("").str.replace(" ", "", regex=False)
    ok = ids.str.fullmatch(r"[+-]?[0-9]+")
    facts = facts[ok].copy()
    facts["entity_id"] = ids[ok].map(int)
    facts = facts[facts.entity_id.abs() < 2**63]
    facts["v"] = facts.value.map(lambda v: None if v is None else re.sub(r"[ \t\n\x0b\f\r]+ ", "", v))
    out = {}
    for (e, n), g in facts.groupby(["entity_id", "name"], dropna=False):
        vals = [x for x in g.v if x is not None]
        out[(e, n)] = max(vals) if vals else None
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_type_accounts_against_python(spark, data_dir, scale):
    root = root_of(data_dir, scale)
    cells = py_pivot(root)
    kinds = defaultdict(set)
    for (_, name), v in cells.items():
        k, _ = py_classify(v)
        kinds[name]
        if k != "null":
            kinds[name].add(k)
    targets = {"int": "bigint", "float": "decimal(38,6)", "date": "date", "boolean": "boolean", "text": "string"}
    want = {}
    for name, ks in kinds.items():
        if len(ks) == 1:
            t = targets[next(iter(ks))]
        elif ks == {"int", "float"}:
            t = "decimal(38,6)"
        else:
            t = "string"
        want[name] = (len(ks), tuple(sorted(ks)), t)
    got = {r["name"]: (r["n_types"], tuple(r["types"]), r["target_type"])
           for r in analyse.type_accounts(spark, root).collect()}
    assert got == want


def test_apply_schema_and_typed_columns(spark, data_dir):
    root = root_of(data_dir, "sf0.01")
    types = {r["name"]: r["target_type"] for r in analyse.type_accounts(spark, root).collect()}
    rows = analyse.apply_schema(spark, root).collect()
    for r in rows:
        set_cols = [c for c in ("as_bigint", "as_decimal", "as_date", "as_boolean", "as_string") if r[c] is not None]
        assert r["target_type"] == types[r["name"]]
        assert len(set_cols) <= 1
        if r["target_type"] == "string":
            assert set_cols in ([], ["as_string"])
    typed = analyse.select_typed_columns(spark, root).orderBy("position").collect()
    names = sorted(n for n, t in types.items() if t != "string")
    assert [r["name"] for r in typed] == names
    assert [r["position"] for r in typed] == list(range(len(names)))


@pytest.mark.parametrize("scale", SCALES)
def test_classify_and_numbers_against_python(spark, data_dir, scale):
    root = root_of(data_dir, scale)
    facts = distinct_facts(root)
    want = {(f, ln): py_classify(v) for f, ln, v in zip(facts.file, facts.line, facts.value)}
    got = {(r["file"], r["line"]): r for r in clean.classify_value(spark, root).collect()}
    assert set(got) == set(want)
    for key, (kind, number) in want.items():
        assert got[key]["value_type"] == kind, key
        if kind in ("int", "float"):
            assert got[key]["as_number"] == number


def test_pivot_accounts_mode_cases(spark, tmp_path):
    rows = [
        ("/c/2016-01-01/a.xml.csv", 2, "Assets", "10000001", "10"),
        ("/c/2016-01-01/a.xml.csv", 3, "Assets", "10000001", "10"),
        ("/c/2016-01-01/a.xml.csv", 4, "Assets", "10000001", "9"),
        ("/c/2016-01-01/a.xml.csv", 5, "Equity", "10000001", None),
        ("/c/2016-01-01/b.xml.csv", 2, "Assets", "10000002", "5"),
        ("/c/2016-01-01/b.xml.csv", 3, "Assets", "10000002", "7"),
        ("/c/2016-01-01/c.xml.csv", 2, "Assets", None, "1"),
        ("/c/2016-01-01/c.xml.csv", 3, "Assets", "abc", "1"),
        ("/c/2016-01-01/c.xml.csv", 4, "Assets", "NaN", "1"),
    ]
    df = spark.createDataFrame(rows, "file string, line bigint, name string, entity_identifier string, value string")
    for extra in ["dec", "prec", "lang", "unit_ref", "context_ref", "start", "end_instant", "dimensions", "overflow"]:
        df = df.withColumn(extra, df["value"].substr(0, 0).cast("string"))
    df.write.parquet(str(tmp_path / "fact_rows.parquet"))
    mx = {(r["entity_id"], r["name"]): r["value"] for r in analyse.pivot_accounts(spark, str(tmp_path)).collect()}
    md = {(r["entity_id"], r["name"]): r["value"] for r in analyse.pivot_accounts_mode(spark, str(tmp_path)).collect()}
    assert mx == {(10000001, "Assets"): "9", (10000001, "Equity"): None, (10000002, "Assets"): "7"}
    assert md == {(10000001, "Assets"): "10", (10000001, "Equity"): None, (10000002, "Assets"): "7"}


def test_approx_concept_coverage_within_bounds(spark, data_dir):
    root = root_of(data_dir, "sf0.01")
    exact = {r["name"]: r["mean"] for r in analyse.feature_means(spark, root).collect()}
    total = analyse.filter_valid_ids(spark, root).select("entity_id").distinct().count()
    est = {r["name"]: r for r in analyse.approx_concept_coverage(spark, root).collect()}
    assert set(est) == set(exact)
    close = 0
    for name, share in exact.items():
        companies = share * total
        e = est[name]["companies_est"]
        assert 0 <= e <= total * 1.05
        close += abs(e - companies) <= 0.05 * companies
    assert close >= 0.95 * len(exact)


def test_lowest_band_labels(spark, data_dir):
    root = root_of(data_dir, "sf0.01")
    rows = analyse.lowest_band_labels(spark, root).collect()
    assert rows and all(re.fullmatch(r"\w+", r["label"]) for r in rows)


def py_shred(path, content):
    if content is None:
        return None
    data = bytes(content)
    try:
        if path.endswith(".gz"):
            data = gzip.decompress(data)
        text = data.decode("utf-8")
        if "<!DOCTYPE" in text:
            return None
        root = ET.fromstring(data)
    except Exception:
        return None
    facts = []
    for el in root.iter():
        if "contextRef" in el.attrib:
            nil = el.attrib.get("{http://www.w3.org/2001/XMLSchema-instance}nil") == "true"
            facts.append((el.attrib["contextRef"], el.attrib.get("unitRef"), None if nil else "".join(el.itertext())))
    return facts


@pytest.mark.parametrize("scale", SCALES)
def test_extract_facts_against_element_tree(spark, data_dir, scale):
    root = root_of(data_dir, scale)
    docs = table(root, "filing_docs")
    want = {}
    for doc_id, path, content in zip(docs.doc_id, docs.path, docs.content):
        facts = py_shred(path, content)
        if facts:
            for i, f in enumerate(facts, 1):
                want[(doc_id, i)] = f
    got = {(r["doc_id"], r["ordinal"]): (r["context_ref"], r["unit_ref"], r["value"])
           for r in convert.extract_facts(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_filing_status_counts(spark, data_dir, scale):
    root = root_of(data_dir, scale)
    docs = table(root, "filing_docs")
    status = {r["doc_id"]: r for r in convert.filing_status(spark, root).collect()}
    assert set(status) == set(docs.doc_id)
    for doc_id, path, content in zip(docs.doc_id, docs.path, docs.content):
        facts = py_shred(path, content)
        s = status[doc_id]
        if content is None:
            assert s["outcome"] == "not_found"
        elif facts is None:
            assert s["outcome"] == "unreadable" and s["n_facts"] == 0
        else:
            assert s["outcome"] in ("ok", "unresolved") and s["n_facts"] == len(facts)
            assert (s["outcome"] == "unresolved") == (s["n_unresolved"] > 0)


def test_convert_filings_skips_converted_documents(spark, data_dir):
    root = root_of(data_dir, "sf0.01")
    pending = {r["doc_id"] for r in convert.pending_conversions(spark, root).collect()}
    converted = convert.convert_filings(spark, root)
    ids = {r["doc_id"] for r in converted.select("doc_id").distinct().collect()}
    assert ids <= pending
    bad = converted.where("value_length != coalesce(length(value), 0)").count()
    assert bad == 0


def py_round(x, places):
    if places is None:
        return x
    q = Decimal(1).scaleb(-places)
    return (x / q).quantize(Decimal(1), rounding=ROUND_HALF_UP) * q


@pytest.mark.parametrize("scale", SCALES)
def test_validate_calculations_against_python(spark, data_dir, scale):
    root = root_of(data_dir, scale)
    facts = distinct_facts(root)
    rules = table(root, "calc_rules").drop_duplicates()
    keep = facts.dimensions.isna() | facts.dimensions.isin(["", "[]"])
    keep &= facts.value.fillna("").str.fullmatch(r"-?[0-9]+(\.[0-9]+)?")
    facts = facts[keep]
    groups = defaultdict(lambda: defaultdict(list))
    for r in facts.itertuples(index=False):
        key = (r.file, r.context_ref, r.unit_ref, r.start, r.end_instant)
        groups[key][r.name].append((Decimal(r.value).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP), r.dec))
    want = set()
    for key, concepts in groups.items():
        values = {}
        for name, vs in concepts.items():
            if len({v for v, _ in vs}) == 1:
                decs = [int(d) for _, d in vs if d is not None and re.fullmatch(r"[+-]?[0-9]+", d)]
                values[name] = (vs[0][0], min(decs) if decs else None)
        for parent, g in rules.groupby("parent"):
            if parent not in values:
                continue
            parts = [(w, values[c][0]) for c, w in zip(g.child, g.weight) if c in values]
            if not parts:
                continue
            reported, places = values[parent]
            computed = sum(Decimal(int(w)) * v for w, v in parts)
            if py_round(reported, places) != py_round(computed, places):
                want.add(key + (parent,))
    got = {(r["file"], r["context_ref"], r["unit_ref"], r["start"], r["end_instant"], r["parent"])
           for r in clean.validate_calculations(spark, root).collect()}
    assert got == want


def test_rounding_is_exact(spark):
    cases = [("1499999999", -9, "1000000000"), ("1499999.9", -6, "1000000"), ("1500000", -6, "2000000"), ("-0.5", 0, "-1"),
             ("2.345", 2, "2.35"), ("1" + "0" * 27, 6, "1" + "0" * 27), ("7.5", None, "7.5"), ("7", -40, "0"), ("9" * 32, -31, None)]
    rows = spark.createDataFrame([(x, p) for x, p, _ in cases], "x string, p int")
    got = rows.select(validate.round_half_away(F.col("x").cast(validate.AMOUNT), F.col("p")).alias("r")).collect()
    assert [r["r"] for r in got] == [want and Decimal(want) for *_, want in cases]


@pytest.mark.parametrize("scale", SCALES)
def test_nest_accounts_against_pandas(spark, data_dir, scale):
    root = root_of(data_dir, scale)
    facts = distinct_facts(root).sort_values(["file", "line"])
    cols = ["line", "name", "context_ref", "unit_ref", "start", "end_instant", "value"]
    want = {f: [tuple(normalize(x) for x in row) for row in g[cols].itertuples(index=False)]
            for f, g in facts.groupby("file")}
    got = {r["file"]: [tuple(normalize(x) for x in s) for s in r["facts"]] for r in analyse.nest_accounts(spark, root).collect()}
    assert got == want


def test_write_fact_csv_round_trip(spark, data_dir):
    root = root_of(data_dir, "odd")
    facts = distinct_facts(root)
    fields = ["name", "dec", "prec", "lang", "unit_ref", "context_ref", "entity_identifier",
              "start", "end_instant", "value", "dimensions"]
    got = {(r["file"], r["line"]): r for r in clean.write_fact_csv(spark, root).collect()}
    assert len(got) == len(facts)
    for row in facts.itertuples(index=False):
        r = got[(row.file, row.line)]
        for f in fields:
            v = getattr(row, f)
            assert r[f] == v or (v == "" and r[f] is None), (row.file, row.line, f)


def test_write_fact_parquet_copies(spark, data_dir):
    root = root_of(data_dir, "sf0.01")
    rows = clean.write_fact_parquet(spark, root).collect()
    days = {r["file"].split("/")[2] for r in rows}
    latest = max(d for d in days if re.fullmatch(r"\d{4}-\d{2}-\d{2}", d))
    for r in rows:
        assert r["copies"] == (2 if r["file"].split("/")[2] == latest else 1)
    assert len(rows) == len(distinct_facts(root))


def test_write_filings_round_trip(spark, data_dir):
    root = root_of(data_dir, "odd")
    docs = table(root, "filing_docs")
    got = {r["doc_id"]: r for r in convert.write_filings(spark, root).collect()}
    assert len(got) == len(docs)
    for row in docs.itertuples(index=False):
        r = got[row.doc_id]
        assert r["path"] == row.path and r["filing_key"] == row.filing_key and r["url"] == row.url
        assert (None if r["content"] is None else bytes(r["content"])) == (None if row.content is None else bytes(row.content))
        assert str(r["published_day"]) == str(row.published_day)


def test_write_taxonomy_list_round_trip(spark, data_dir):
    root = root_of(data_dir, "sf0.01")
    want = Counter((str(r["published_day"]), r["version"]) for r in convert.relink_taxonomy(spark, root).collect()
                   if r["version"] is not None)
    got = convert.write_taxonomy_list(spark, root).collect()
    assert Counter((str(r["published_day"]), r["version"]) for r in got) == want
    assert all(r["path"].startswith("/filings/") for r in got)


def test_scan_account_csv_matches_pivot(spark, data_dir):
    root = root_of(data_dir, "odd")
    pivot = {(r["entity_id"], r["name"]): r["value"] for r in analyse.pivot_accounts(spark, root).collect()}
    back = {(r["entity_id"], r["name"]): r["value"] for r in analyse.scan_account_csv(spark, root).collect()}
    assert set(pivot) <= set(back)
    for key, value in back.items():
        expected = pivot.get(key)
        assert value == (None if expected == "none" else expected) or (expected == "" and value is None), key


@pytest.mark.parametrize("scale", SCALES)
def test_filing_outcomes_by_day(spark, data_dir, scale):
    root = root_of(data_dir, scale)
    docs = table(root, "filing_docs")
    status = {r["doc_id"]: r for r in convert.filing_status(spark, root).collect()}
    want = defaultdict(Counter)
    for doc_id, day in zip(docs.doc_id, docs.published_day):
        s = status[doc_id]
        want[str(day)][s["outcome"]] += 1
        want[str(day)]["facts"] += s["n_facts"]
        want[str(day)]["unresolved_facts"] += s["n_unresolved"]
    got = {str(r["published_day"]): r for r in convert.filing_outcomes_by_day(spark, root).collect()}
    assert set(got) == set(want)
    for day, c in want.items():
        for k in ("ok", "unresolved", "unreadable", "not_found", "facts", "unresolved_facts"):
            assert got[day][k] == c[k], (day, k)


@pytest.mark.parametrize("scale", SCALES)
def test_unresolved_references_match_status(spark, data_dir, scale):
    root = root_of(data_dir, scale)
    per_doc = Counter(r["doc_id"] for r in convert.unresolved_references(spark, root).collect())
    status = {r["doc_id"]: r["n_unresolved"] for r in convert.filing_status(spark, root).collect()}
    assert {d: n for d, n in status.items() if n} == dict(per_doc)


def py_text(path, content):
    import zlib

    data = bytes(content)
    if path.endswith(".gz"):
        out = b""
        try:
            out = zlib.decompressobj(16 + zlib.MAX_WBITS).decompress(data)
        except zlib.error:
            pass
        data = out
    return data.decode("utf-8", errors="replace")


@pytest.mark.parametrize("scale", SCALES)
def test_detect_and_relink_taxonomy_against_python(spark, data_dir, scale):
    root = root_of(data_dir, scale)
    docs = table(root, "filing_docs")
    catalogue = dict(zip(table(root, "taxonomy_catalogue").taxonomy, table(root, "taxonomy_catalogue").folder))
    want_links, want_relink = {}, {}
    for doc_id, path, content in zip(docs.doc_id, docs.path, docs.content):
        if content is None:
            continue
        text = py_text(path, content)
        hrefs = [a or b for a, b in re.findall(r"xlink:href\s*=\s*(?:\"([^\"]*\.xsd)\"|'([^']*\.xsd)')", text)]
        for i, h in enumerate(hrefs, 1):
            m = re.search(r"(?:^|/)([0-9]{8}(?:/.*)?)$", h, re.S)
            tail = m.group(1) if m else None
            want_links[(doc_id, i)] = (h, tail[:8] if tail else None, tail[8:14] == "/ifrs/" if tail else None, tail)
        first = next(iter(hrefs), None)
        m = re.search(r"(?:^|/)([0-9]{8}(?:/.*)?)$", first, re.S) if first else None
        version = m.group(1)[:8] if m else None
        folder = catalogue.get(version)
        want_relink[doc_id] = (first, version, folder is not None, f"{folder}/{m.group(1)}" if folder else None)
    got_links = {(r["doc_id"], r["link_no"]): (r["href"], r["version"], r["is_ifrs"], r["from_version"])
                 for r in convert.detect_taxonomy(spark, root).collect()}
    assert got_links == want_links
    got_relink = {r["doc_id"]: (r["href"], r["version"], r["known"], r["local_href"])
                  for r in convert.relink_taxonomy(spark, root).collect()}
    assert got_relink == want_relink


@pytest.mark.parametrize("scale", SCALES)
def test_contexts_and_units_against_element_tree(spark, data_dir, scale):
    root = root_of(data_dir, scale)
    docs = table(root, "filing_docs")
    ns = "{http://www.xbrl.org/2003/instance}"
    want_ctx, want_units = {}, {}
    for doc_id, path, content in zip(docs.doc_id, docs.path, docs.content):
        if py_shred(path, content) is None:
            continue
        data = gzip.decompress(bytes(content)) if path.endswith(".gz") else bytes(content)
        tree = ET.fromstring(data)
        for ctx in tree.iter(f"{ns}context"):
            cid = ctx.get("id")
            if cid is None or (doc_id, cid) in want_ctx:
                continue
            ident = next(ctx.iter(f"{ns}identifier"), None)
            dims = []
            for m in ctx.iter():
                if m.tag.endswith("}explicitMember"):
                    dims += [m.get("dimension"), "".join(m.itertext()).strip()]
            want_ctx[(doc_id, cid)] = (None if ident is None else "".join(ident.itertext()), dims)
        for unit in tree.iter(f"{ns}unit"):
            uid = unit.get("id")
            if uid is None or (doc_id, uid) in want_units:
                continue
            measure = next(unit.iter(f"{ns}measure"), None)
            want_units[(doc_id, uid)] = None if measure is None else "".join(measure.itertext()).strip()
    got_ctx = {(r["doc_id"], r["context_id"]): (r["identifier"], list(r["dimensions"]))
               for r in convert.extract_contexts(spark, root).collect()}
    got_units = {(r["doc_id"], r["unit_id"]): r["measure"] for r in convert.extract_units(spark, root).collect()}
    assert got_ctx == want_ctx
    assert got_units == want_units
