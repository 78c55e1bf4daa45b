"""XBRL instance documents to facts, contexts and units.

Each document is parsed exactly once, on an executor, by a streaming XML
parser inside ``mapInArrow``. The parse yields one row per document holding
three arrays (facts, contexts, units) plus whether it was readable. Every
later step is a native expression: unit and context ids are resolved inside
the document's own row through per-document maps, so resolution needs no
shuffle join and an id can never resolve from another document.
"""

from __future__ import annotations

import gzip
import xml.parsers.expat as expat
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import (
    drop_whitespace_runs,
    encode_char_refs,
    parse_date,
    parse_entity_id,
    safe_length,
    strip_markup,
    strip_unit_prefix,
)
from ledgerflow.sources.documents import small_batches

INSTANCE_NS = "http://www.xbrl.org/2003/instance"
XSI_NS = "http://www.w3.org/2001/XMLSchema-instance"
XML_NS = "http://www.w3.org/XML/1998/namespace"

_SEP = "\x1f"
_XML_LANG = f"{XML_NS}{_SEP}lang{_SEP}xml"
_XSI_NIL_PREFIXED = f"{XSI_NS}{_SEP}nil"

FACT_TYPE = pa.struct([
    ("ordinal", pa.int32()),
    ("namespace", pa.string()),
    ("name", pa.string()),
    ("context_ref", pa.string()),
    ("unit_ref", pa.string()),
    ("decimals", pa.string()),
    ("precision", pa.string()),
    ("lang", pa.string()),
    ("is_nil", pa.bool_()),
    ("value", pa.string()),
])
CONTEXT_TYPE = pa.struct([
    ("context_id", pa.string()),
    ("identifier", pa.string()),
    ("scheme", pa.string()),
    ("start_text", pa.string()),
    ("end_text", pa.string()),
    ("dimensions", pa.list_(pa.string())),
])
UNIT_TYPE = pa.struct([("unit_id", pa.string()), ("measure", pa.string())])

SHRED_ARROW_SCHEMA = pa.schema([
    ("doc_id", pa.int64()),
    ("has_content", pa.bool_()),
    ("readable", pa.bool_()),
    ("error", pa.string()),
    ("facts", pa.list_(FACT_TYPE)),
    ("contexts", pa.list_(CONTEXT_TYPE)),
    ("units", pa.list_(UNIT_TYPE)),
])

SHRED_SCHEMA = (
    "doc_id bigint, has_content boolean, readable boolean, error string, "
    "facts array<struct<ordinal:int,namespace:string,name:string,context_ref:string,unit_ref:string,"
    "decimals:string,precision:string,lang:string,is_nil:boolean,value:string>>, "
    "contexts array<struct<context_id:string,identifier:string,scheme:string,"
    "start_text:string,end_text:string,dimensions:array<string>>>, "
    "units array<struct<unit_id:string,measure:string>>"
)


class UnreadableDocument(Exception):
    pass


def _split_name(name: str) -> tuple[str | None, str, str | None]:
    parts = name.split(_SEP)
    if len(parts) == 3:
        return parts[0], parts[1], parts[2]
    if len(parts) == 2:
        return parts[0], parts[1], None
    return None, parts[0], None


class _Shredder:
    """Streaming handlers that collect facts, contexts and units of one document."""

    def __init__(self) -> None:
        self.facts: list[dict] = []
        self.contexts: dict[str, dict] = {}
        self.units: dict[str, dict] = {}
        self.lang: list[str | None] = [None]
        self.active: list[list[str]] = []
        self.stack: list[tuple] = []
        self.context: dict | None = None
        self.unit: dict | None = None

    def start(self, name: str, attrs: dict) -> None:
        uri, local, prefix = _split_name(name)
        lang = attrs.get(_XML_LANG, self.lang[-1])
        self.lang.append(lang)
        actions = []
        if "contextRef" in attrs:
            nil = attrs.get(_XSI_NIL_PREFIXED)
            if nil is None:
                nil = next((v for k, v in attrs.items() if k.startswith(_XSI_NIL_PREFIXED + _SEP)), None)
            fact = {
                "ordinal": len(self.facts) + 1,
                "namespace": uri,
                "name": f"{prefix}:{local}" if prefix else local,
                "context_ref": attrs.get("contextRef"),
                "unit_ref": attrs.get("unitRef"),
                "decimals": attrs.get("decimals"),
                "precision": attrs.get("precision"),
                "lang": lang,
                "is_nil": nil is not None and nil.strip() == "true",
                "value": None,
            }
            self.facts.append(fact)
            buf: list[str] = []
            self.active.append(buf)
            actions.append(("fact", fact, buf))
        if uri == INSTANCE_NS and local == "context" and self.context is None:
            self.context = {"id": attrs.get("id"), "identifier": None, "scheme": None,
                            "start": None, "end": None, "dims": [], "seen_identifier": False}
            actions.append(("context",))
        elif uri == INSTANCE_NS and local == "unit" and self.unit is None:
            self.unit = {"id": attrs.get("id"), "measure": None, "seen_measure": False}
            actions.append(("unit",))
        elif self.context is not None:
            if uri == INSTANCE_NS and local == "identifier" and not self.context["seen_identifier"]:
                self.context["seen_identifier"] = True
                self.context["scheme"] = attrs.get("scheme")
                buf = []
                self.active.append(buf)
                actions.append(("identifier", buf))
            elif uri == INSTANCE_NS and local in ("startDate", "endDate", "instant"):
                buf = []
                self.active.append(buf)
                actions.append(("date", local, buf))
            elif local == "explicitMember":
                buf = []
                self.active.append(buf)
                actions.append(("member", attrs.get("dimension"), buf))
        elif self.unit is not None:
            if uri == INSTANCE_NS and local == "measure" and not self.unit["seen_measure"]:
                self.unit["seen_measure"] = True
                buf = []
                self.active.append(buf)
                actions.append(("measure", buf))
        self.stack.append(tuple(actions))

    def end(self, name: str) -> None:
        self.lang.pop()
        for action in reversed(self.stack.pop()):
            kind = action[0]
            if kind == "fact":
                _, fact, buf = action
                self._release(buf)
                fact["value"] = None if fact["is_nil"] else "".join(buf)
            elif kind == "identifier":
                self._release(action[1])
                self.context["identifier"] = "".join(action[1])
            elif kind == "date":
                _, local, buf = action
                self._release(buf)
                text = "".join(buf)
                if local == "startDate":
                    self.context["start"] = text
                elif self.context["end"] is None:
                    self.context["end"] = text
            elif kind == "member":
                _, dimension, buf = action
                self._release(buf)
                self.context["dims"].extend([dimension, "".join(buf).strip()])
            elif kind == "measure":
                self._release(action[1])
                self.unit["measure"] = "".join(action[1]).strip()
            elif kind == "context":
                ctx, self.context = self.context, None
                if ctx["id"] is not None and ctx["id"] not in self.contexts:
                    self.contexts[ctx["id"]] = {
                        "context_id": ctx["id"], "identifier": ctx["identifier"],
                        "scheme": ctx["scheme"], "start_text": ctx["start"],
                        "end_text": ctx["end"], "dimensions": ctx["dims"],
                    }
            elif kind == "unit":
                unit, self.unit = self.unit, None
                if unit["id"] is not None and unit["id"] not in self.units:
                    self.units[unit["id"]] = {"unit_id": unit["id"], "measure": unit["measure"]}

    def _release(self, buf: list[str]) -> None:
        # Buffers are compared by identity: two open ones can hold equal text.
        for i in range(len(self.active) - 1, -1, -1):
            if self.active[i] is buf:
                del self.active[i]
                return

    def text(self, data: str) -> None:
        for buf in self.active:
            buf.append(data)


def _refuse_doctype(*_args) -> None:
    raise UnreadableDocument("doctype")


def shred_bytes(path: str | None, content: bytes) -> dict:
    """Parse one stored document; never raises, an unreadable one is reported."""
    data = bytes(content)
    if path is not None and path.endswith(".gz"):
        try:
            data = gzip.decompress(data)
        except (OSError, EOFError, zlib.error):
            return {"readable": False, "error": "bad gzip"}
    try:
        data.decode("utf-8")
    except UnicodeDecodeError:
        return {"readable": False, "error": "not utf-8"}
    shredder = _Shredder()
    parser = expat.ParserCreate(encoding="UTF-8", namespace_separator=_SEP)
    parser.namespace_prefixes = True
    parser.buffer_text = True
    parser.StartDoctypeDeclHandler = _refuse_doctype
    parser.StartElementHandler = shredder.start
    parser.EndElementHandler = shredder.end
    parser.CharacterDataHandler = shredder.text
    try:
        parser.Parse(data, True)
    except UnreadableDocument as e:
        return {"readable": False, "error": str(e)}
    except expat.ExpatError as e:
        return {"readable": False, "error": f"malformed: {e}"}
    return {
        "readable": True,
        "error": None,
        "facts": shredder.facts,
        "contexts": list(shredder.contexts.values()),
        "units": list(shredder.units.values()),
    }


def _shred_batches(batches):
    for batch in small_batches(batches):
        rows = []
        for doc_id, path, content in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "path", "content"))):
            if content is None:
                rows.append({"doc_id": doc_id, "has_content": False, "readable": False,
                             "error": "not found", "facts": [], "contexts": [], "units": []})
                continue
            out = shred_bytes(path, content)
            rows.append({
                "doc_id": doc_id, "has_content": True, "readable": out["readable"],
                "error": out["error"], "facts": out.get("facts", []),
                "contexts": out.get("contexts", []), "units": out.get("units", []),
            })
        yield pa.RecordBatch.from_pylist(rows, schema=SHRED_ARROW_SCHEMA)


def shred_documents(docs: DataFrame) -> DataFrame:
    """One row per stored document: readable flag, error and its facts, contexts and units.

    Only doc_id, path and content cross into Python. Documents are
    independent, so the parse scales with the number of tasks.
    """
    return docs.select("doc_id", "path", "content").mapInArrow(_shred_batches, SHRED_SCHEMA)


def extract_facts(shredded: DataFrame) -> DataFrame:
    """One row per fact element of each readable document, in document order."""
    return shredded.select("doc_id", F.inline("facts")).drop("namespace")


def _context_row(c: Column) -> Column:
    return F.struct(
        c["context_id"].alias("context_id"),
        c["identifier"].alias("identifier"),
        c["scheme"].alias("scheme"),
        parse_date(c["start_text"]).alias("period_start"),
        parse_date(c["end_text"]).alias("period_end"),
        c["dimensions"].alias("dimensions"),
    )


def extract_contexts(shredded: DataFrame) -> DataFrame:
    """One row per context id of each readable document (first occurrence wins)."""
    return shredded.select("doc_id", F.inline(F.transform("contexts", _context_row)))


def extract_units(shredded: DataFrame) -> DataFrame:
    """One row per unit id of each readable document with its first measure."""
    return shredded.select("doc_id", F.inline("units"))


def _unit_map(units: Column) -> Column:
    return F.map_from_entries(F.transform(units, lambda u: F.struct(u["unit_id"], u["measure"])))


def _context_map(contexts: Column) -> Column:
    return F.map_from_entries(
        F.transform(contexts, lambda c: F.struct(c["context_id"], _context_row(c)))
    )


def _lookup(m: Column, key: Column) -> Column:
    return F.when(key.isNotNull() & (key != ""), F.try_element_at(m, key))


def resolved_facts(shredded: DataFrame) -> DataFrame:
    """Facts with their unit measure and context, looked up within the same document."""
    with_maps = shredded.select(
        "doc_id", "facts",
        _unit_map(F.col("units")).alias("unit_map"),
        _context_map(F.col("contexts")).alias("context_map"),
    )
    resolved = F.transform(
        "facts",
        lambda f: F.struct(
            f["ordinal"].alias("ordinal"),
            f["namespace"].alias("namespace"),
            f["name"].alias("name"),
            f["context_ref"].alias("context_ref"),
            f["unit_ref"].alias("unit_ref"),
            f["decimals"].alias("decimals"),
            f["precision"].alias("precision"),
            f["lang"].alias("lang"),
            f["is_nil"].alias("is_nil"),
            f["value"].alias("value"),
            _lookup(F.col("unit_map"), f["unit_ref"]).alias("unit"),
            _lookup(F.col("context_map"), f["context_ref"]).alias("context"),
        ),
    )
    return with_maps.select("doc_id", F.inline(resolved))


def resolve_units(shredded: DataFrame) -> DataFrame:
    """Each fact's unit id replaced by that document's measure."""
    return resolved_facts(shredded).select("doc_id", "ordinal", "unit_ref", "unit")


def resolve_contexts(shredded: DataFrame) -> DataFrame:
    """Each fact's context id replaced by that document's identifier, period and dimensions."""
    return resolved_facts(shredded).select(
        "doc_id",
        "ordinal",
        "context_ref",
        F.col("context.identifier").alias("entity_id"),
        F.col("context.period_start").alias("period_start"),
        F.col("context.period_end").alias("period_end"),
        F.coalesce(F.col("context.dimensions"), F.array().cast("array<string>")).alias("dimensions"),
    )


def converted_facts(shredded: DataFrame) -> DataFrame:
    """Cleaned fact rows of shredded documents, ready for the facts table.

    Units and contexts are resolved; non-ASCII text becomes character
    references, the value loses tabs and tags, units lose their prefix and
    the company identifier becomes a bigint.
    """
    value = strip_markup(encode_char_refs("value"))
    return resolved_facts(shredded).select(
        "doc_id",
        "ordinal",
        encode_char_refs("name").alias("name"),
        encode_char_refs("decimals").alias("decimals"),
        encode_char_refs("lang").alias("lang"),
        strip_unit_prefix("unit").alias("unit"),
        parse_entity_id("context.identifier").alias("entity_id"),
        F.col("context.period_start").alias("period_start"),
        F.col("context.period_end").alias("period_end"),
        value.alias("value"),
        F.coalesce(F.col("context.dimensions"), F.array().cast("array<string>")).alias("dimensions"),
        safe_length(value).alias("value_length"),
    )


def account_facts(shredded: DataFrame) -> DataFrame:
    """Company, namespace, concept and cleaned value of every fact with a company number.

    The concept is the element's local name. With its namespace it means the same in every
    filing, whatever prefix the filer chose.
    """
    local = F.substring_index(F.col("name"), ":", -1)
    return resolved_facts(shredded).select(
        parse_entity_id("context.identifier").alias("entity_id"),
        F.coalesce("namespace", F.lit("")).alias("namespace"),
        encode_char_refs(local).alias("concept"),
        drop_whitespace_runs(strip_markup(encode_char_refs("value"))).alias("value"),
    ).where(F.col("entity_id").isNotNull())


# Sign, digits and decimals of a number that decimal(38,6) holds without rounding.
_EXACT_NUMBER = "^\\s*([+-]?)0*([0-9]{1,32})(?:(\\.[0-9]{1,6})0*)?\\s*\\z"


def figures_of_filings(shredded: DataFrame, versions: DataFrame) -> DataFrame:
    """The numeric facts of every readable document, as typed figures.

    ``versions`` has each document's ``doc_id``, ``published_day`` and ``taxonomy``. Facts with dimensions, and
    those without a unit, a period or a company number, are left out. A name starts with the last part of its
    namespace, so the filer's prefixes don't matter. ``shredded`` must be a stored table: the figures are
    numbered in the order in which it is read.
    """
    value = F.concat(*(F.regexp_extract("value", _EXACT_NUMBER, group) for group in (1, 2, 3))).try_cast("decimal(38,6)")
    local = F.substring_index("name", ":", -1)
    space = F.when(F.col("namespace") != "", F.substring_index("namespace", "/", -1))
    numbered = resolved_facts(shredded.where("readable")).withColumn("figure_id", F.monotonically_increasing_id())
    figures = numbered.select(
        "figure_id", "doc_id", "ordinal",
        parse_entity_id("context.identifier").alias("entity_id"),
        F.coalesce(F.concat(space, F.lit(":"), local), local).alias("name"),
        strip_unit_prefix("unit").alias("unit"),
        F.col("context.period_start").alias("period_start"),
        F.col("context.period_end").alias("period_end"),
        F.when(~F.col("is_nil"), value).alias("value"),
        F.col("is_nil"), F.size("context.dimensions").alias("n_dimensions"),
    ).where("unit IS NOT NULL AND period_end IS NOT NULL AND entity_id IS NOT NULL AND n_dimensions = 0 "
            "AND (is_nil OR value IS NOT NULL)")
    return figures.join(versions, "doc_id").select(
        "figure_id", F.col("doc_id").alias("report_id"), "ordinal", "entity_id", "published_day",
        F.coalesce("taxonomy", F.lit("")).alias("taxonomy"), "name", "unit", "period_start", "period_end", "value")


def newest_readable(shredded: DataFrame, filing_docs: DataFrame) -> DataFrame:
    """The parsed documents that are the newest readable version of their filing.

    An unreadable newer version doesn't hide a readable older one.
    """
    versions = filing_docs.select("doc_id", "filing_key", "published_day", "path")
    readable = shredded.where("readable").select("doc_id").join(versions, "doc_id")
    newest = readable.groupBy("filing_key").agg(F.max(F.struct("published_day", "path", "doc_id")).alias("newest"))
    return shredded.join(newest.select("newest.doc_id"), "doc_id", "left_semi")


def _with_flagged_facts(shredded: DataFrame) -> DataFrame:
    """Documents with their facts flagged where the document does not define a unit or context id.

    The ids a document defines come out of a generator of one row, so they are put
    together once for each document and not once for each fact.
    """
    def ids(entries: str, name: str) -> Column:
        return F.map_from_entries(F.transform(entries, lambda e: F.struct(e[name], F.lit(True))))

    def undefined(ref: Column, defined: str) -> Column:
        return ref.isNotNull() & (ref != "") & ~F.map_contains_key(F.col(defined), ref)

    defined = F.struct(ids("units", "unit_id").alias("unit_ids"), ids("contexts", "context_id").alias("context_ids"))
    flagged = F.transform(
        "facts",
        lambda f: F.struct(
            f["ordinal"].alias("ordinal"), f["name"].alias("name"),
            f["unit_ref"].alias("unit_ref"), f["context_ref"].alias("context_ref"),
            undefined(f["unit_ref"], "unit_ids").alias("bad_unit"),
            undefined(f["context_ref"], "context_ids").alias("bad_context"),
        ),
    )
    documents = shredded.select("doc_id", "has_content", "readable", "facts", F.inline(F.array(defined)))
    return documents.select("doc_id", "has_content", "readable", flagged.alias("facts"))


def filing_status(shredded: DataFrame) -> DataFrame:
    """One outcome per stored document: not_found, unreadable, unresolved or ok."""
    n_unresolved = F.size(F.filter("facts", lambda f: f["bad_unit"] | f["bad_context"]))
    status = _with_flagged_facts(shredded).select(
        "doc_id", "has_content", "readable",
        F.when(F.col("readable"), F.size("facts")).otherwise(0).cast("int").alias("n_facts"),
        F.when(F.col("readable"), n_unresolved).otherwise(0).cast("int").alias("n_unresolved"),
    )
    outcome = (
        F.when(~F.col("has_content"), F.lit("not_found"))
        .when(~F.col("readable"), F.lit("unreadable"))
        .when(F.col("n_unresolved") > 0, F.lit("unresolved"))
        .otherwise(F.lit("ok"))
    )
    return status.select("doc_id", outcome.alias("outcome"), "n_facts", "n_unresolved")


def outcomes_by_day(status: DataFrame, filing_docs: DataFrame) -> DataFrame:
    """Per publication day: stored filings that parsed ok, had unresolved references,
    could not be read or were never fetched, and the facts they gave."""
    days = filing_docs.select("doc_id", "published_day")
    joined = status.join(days, "doc_id")
    kinds = ["ok", "unresolved", "unreadable", "not_found"]
    return joined.groupBy("published_day").agg(
        *[F.count_if(F.col("outcome") == k).alias(k) for k in kinds],
        F.sum("n_facts").cast("bigint").alias("facts"),
        F.sum("n_unresolved").cast("bigint").alias("unresolved_facts"),
    )


def unresolved_references(shredded: DataFrame) -> DataFrame:
    """Facts whose non-empty unit or context id their own filing does not define.

    ``missing`` is 'unit', 'context' or 'both'; the facts themselves stay in
    every other table, with null unit or context.
    """
    rows = _with_flagged_facts(shredded.where("readable")).select("doc_id", F.inline(F.filter("facts", lambda f: f["bad_unit"] | f["bad_context"])))
    missing = (
        F.when(F.col("bad_unit") & F.col("bad_context"), F.lit("both"))
        .when(F.col("bad_unit"), F.lit("unit"))
        .otherwise(F.lit("context"))
    )
    return rows.select("doc_id", "ordinal", "name", "unit_ref", "context_ref", missing.alias("missing"))
