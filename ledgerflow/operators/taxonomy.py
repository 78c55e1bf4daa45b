"""Taxonomy links of filings and the taxonomy lists of converted files.

A filing names its taxonomy through ``xlink:href`` links to ``.xsd`` files.
The version is the first 8-digit path segment of a link; the catalogue maps
known versions to local copies. The catalogue is one row per published version, so
a subquery gathers it into one map, and the per-document work stays inside each
document's row with no shuffle of the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import base_name, fact_file_name

# Attribute values of xlink:href ending in '.xsd', taken within their quotes.
SCHEMA_LINK_PATTERN = (
    "xlink:href\\s*=\\s*(?:\"[^\"]*\\.xsd\"|'[^']*\\.xsd')"
)
_LINK_VALUE = "(?s)^xlink:href\\s*=\\s*[\"'](.*)[\"']$"
_FROM_VERSION = "(?s)(?:^|/)([0-9]{8}(?:/.*)?)$"


def link_attributes(text: Column) -> Column:
    """The full ``xlink:href="...xsd"`` attribute texts of a document, in text order."""
    return F.regexp_extract_all(text, F.lit(SCHEMA_LINK_PATTERN), 0)


def href_of(attribute: Column) -> Column:
    return F.regexp_extract(attribute, _LINK_VALUE, 1)


def from_version(href: Column) -> Column:
    """The href from its first 8-digit path segment to its end, or null."""
    found = F.regexp_extract(href, _FROM_VERSION, 1)
    return F.when(found != "", found)


def _ifrs(tail: Column) -> Column:
    return F.when(tail.isNotNull(), F.substring(tail, 9, 6) == "/ifrs/")


def taxonomy_version(text: Column) -> Column:
    """The version that a document's first schema link names, or null."""
    return F.substring(from_version(href_of(F.try_element_at(link_attributes(text), F.lit(1)))), 1, 8)


def detect_taxonomy(texts: DataFrame) -> DataFrame:
    """Every schema link of each document with its version, IFRS flag and tail.

    ``texts`` has columns doc_id and text.
    """
    links = texts.select("doc_id", F.posexplode(link_attributes(F.col("text"))).alias("pos", "attr"))
    href = href_of(F.col("attr"))
    tail = from_version(href)
    return links.select(
        "doc_id",
        (F.col("pos") + 1).cast("int").alias("link_no"),
        href.alias("href"),
        F.substring(tail, 1, 8).alias("version"),
        _ifrs(tail).alias("is_ifrs"),
        tail.alias("from_version"),
    )


def catalogue_map(catalogue: DataFrame) -> Column:
    """The catalogue as one map from version to folder, read when the query runs."""
    folders = catalogue.where(F.col("taxonomy").isNotNull()).groupBy("taxonomy").agg(F.max("folder").alias("folder"))
    return folders.agg(F.map_from_entries(F.collect_list(F.struct("taxonomy", "folder")))).scalar()


def rewrite_schema_refs(texts: DataFrame, catalogue: DataFrame, root: str = "") -> DataFrame:
    """Each document's links to known versions pointed at the local copies.

    Only the attribute values of known links change; every other character
    stays. Result columns: doc_id, text, changed.
    """
    texts = texts.withColumn("folders", catalogue_map(catalogue))
    attrs = F.array_distinct(link_attributes(F.col("text")))

    def replacement(attr: Column) -> Column:
        href = href_of(attr)
        tail = from_version(href)
        folder = F.try_element_at("folders", F.substring(tail, 1, 8))
        new_href = F.concat(F.lit(root), folder, F.lit("/"), tail)
        new_attr = F.concat(
            F.regexp_extract(attr, "^(xlink:href\\s*=\\s*[\"'])", 1), new_href,
            F.substring(attr, -1, 1),
        )
        return F.struct(attr.alias("old"), new_attr.alias("new"))

    swaps = F.filter(F.transform(attrs, replacement), lambda s: s["new"].isNotNull())
    rewritten = F.aggregate(swaps, F.col("text"), lambda acc, s: F.replace(acc, s["old"], s["new"]))
    return texts.select("doc_id", rewritten.alias("text"), (F.size(swaps) > 0).alias("changed"))


def relink_taxonomy(texts: DataFrame, catalogue: DataFrame, root: str = "", keep_text: bool = False,
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """The first schema link of each document, its version and its local target.

    ``texts`` has doc_id, published_day and text. Unknown versions keep a null
    local_href and ``known`` false; a run never stops on them. With
    ``keep_text`` the result also holds the document with that first link's
    value replaced by local_href, spliced at its position, all else unchanged.
    Columns of ``texts`` named in ``keep`` are passed on.
    """
    first = F.try_element_at(link_attributes(F.col("text")), F.lit(1))
    href = href_of(first)
    tail = from_version(href)
    version = F.substring(tail, 1, 8)
    cols = [
        "doc_id", "published_day", F.when(first.isNotNull(), href).alias("href"),
        version.alias("version"), _ifrs(tail).alias("is_ifrs"), tail.alias("tail"),
        first.alias("attr"), *keep,
    ]
    if keep_text:
        cols.append("text")
    with_link = texts.select(*cols)
    folder = F.try_element_at(catalogue_map(catalogue), F.col("version"))
    looked_up = with_link.withColumn("folder", F.when(F.col("version").isNotNull(), folder))
    local_href = F.when(
        F.col("folder").isNotNull(), F.concat(F.lit(root), F.col("folder"), F.lit("/"), F.col("tail"))
    )
    out = [
        "doc_id", "published_day", "href", "version", "is_ifrs",
        F.col("folder").isNotNull().alias("known"), local_href.alias("local_href"), *keep,
    ]
    if keep_text:
        attr = F.col("attr")
        at = F.instr(F.col("text"), attr)
        new_attr = F.concat(
            F.regexp_extract(attr, "^(xlink:href\\s*=\\s*[\"'])", 1), local_href, F.substring(attr, -1, 1)
        )
        spliced = F.concat(
            F.substring(F.col("text"), F.lit(1), at - 1),
            new_attr,
            F.substring(F.col("text"), at + F.length(attr), F.lit(2147483647)),
        )
        out.append(F.when(local_href.isNotNull(), spliced).otherwise(F.col("text")).alias("text"))
    return looked_up.select(*out)


def clean_taxonomy(c: Column | str) -> Column:
    """A listed version with trailing whitespace removed; empty becomes null."""
    c = F.col(c) if isinstance(c, str) else c
    trimmed = F.regexp_replace(c, "\\s+$", "")
    return F.when(trimmed != "", trimmed)


def list_rows(taxonomy_lists: DataFrame) -> DataFrame:
    """Distinct list rows with a clean version and their fact file key."""
    # Rows sharing (list_file, line) are copies of a list read twice.
    return taxonomy_lists.select(
        "list_file", "line", "file", clean_taxonomy("taxonomy").alias("taxonomy"),
        fact_file_name("file").alias("key"),
    ).distinct()


def lookup_taxonomy(taxonomy_lists: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Each listed version with its local folder; ``known`` flags catalogued versions."""
    rows = list_rows(taxonomy_lists)
    cat = catalogue.select(F.col("taxonomy"), "folder", "is_ifrs", F.lit(True).alias("known"))
    return rows.join(cat, "taxonomy", "left").select(
        "list_file", "line", "file", "taxonomy", "folder", "is_ifrs",
        F.coalesce(F.col("known"), F.lit(False)).alias("known"),
    )


def fact_file_names(fact_rows: DataFrame) -> DataFrame:
    """Distinct base names of the converted fact files."""
    return fact_rows.select(base_name("file").alias("file")).distinct()


def files_with_taxonomy(fact_rows: DataFrame, taxonomy_lists: DataFrame) -> DataFrame:
    """Fact files matched to the list rows that name them, with the listed version."""
    rows = list_rows(taxonomy_lists)
    keyed = rows.select(F.col("key").alias("file"), "list_file", "line", "taxonomy")
    return fact_file_names(fact_rows).join(keyed, "file")


def taxonomy_counts(matched: DataFrame) -> DataFrame:
    """Joined rows per taxonomy version, null being one group."""
    return matched.groupBy("taxonomy").agg(F.count(F.lit(1)).alias("joined_rows"))


def top_taxonomy(counts: DataFrame) -> DataFrame:
    """The non-null version with the most joined rows; ties go to the smallest text."""
    return (
        counts.where(F.col("taxonomy").isNotNull())
        .orderBy(F.desc("joined_rows"), F.asc("taxonomy"))
        .limit(1)
    )


def select_dominant_taxonomy(fact_rows: DataFrame, taxonomy_lists: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fact files whose filing used the most frequent version, and the count per version.

    Every matching list row counts, repeats included. The winner is one row,
    so the semi-join broadcasts a single value.
    """
    listed = taxonomy_lists.select(
        fact_file_name("file").alias("file"), clean_taxonomy("taxonomy").alias("taxonomy")
    )
    joined = fact_file_names(fact_rows).join(listed, "file")
    counts = taxonomy_counts(joined)
    top = top_taxonomy(counts).select("taxonomy")
    files = joined.join(F.broadcast(top), "taxonomy", "left_semi").select("file", "taxonomy").distinct()
    return files, counts
