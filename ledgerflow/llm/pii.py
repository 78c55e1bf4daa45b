"""Find and redact personal data in whole texts.

Patterns with checks (address parts, the card checksum, digit counts) find emails,
IP addresses, card and phone numbers. Wider patterns then propose further spans:
long mixed codes that may be secrets, and digit groups that fail a check. Boosted
trees judge these by their format and context. They learn from spans whose nature
is known: codes assigned to a name such as "token", and numbers that do pass the
checksum, in all documents. For each kind, the threshold is the lowest score from which on held-out
spans are nearly always true.

Positions are in characters, from 0, with an exclusive end. Null and empty texts
have no spans. Repeated rows are searched each on their own. Where known spans of
both sorts are missing, as in small or empty tables, only the checked patterns count.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.rows import by_row, number_rows
from ledgerflow.tables import materialize

LOCAL, LABEL = "A-Za-z0-9._%+-", "A-Za-z0-9-"

# In output order. A match can only begin at the start of a run or where the last match ended;
# saying so, and never giving characters back, keeps the search linear in very long runs.
PATTERNS = {
    "email": rf"(?:(?<![{LOCAL}])|\G)[{LOCAL}]++@[{LABEL}]++(?:\.[{LABEL}]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "secret": r"(?<![A-Za-z0-9_+/=-])(?=[A-Za-z_+/=-]*+[0-9])[A-Za-z0-9_+/=-]{16,}+",
}
KINDS = list(PATTERNS)
CHECKED = KINDS[:4]

OCTET = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[1-9]|)"
NAMED = r"(?i)(?:token|secret|key|passw(?:or)?d|pwd|auth)\W{1,5}\z"

CONTEXT = 24
PRECISION = 0.95


def features() -> dict[str, Column]:
    """Format and context of a proposed span, as the trees see it."""
    return {
        "secret": F.col("kind") == "secret",
        "length": F.length("found"),
        "digits": F.length(F.regexp_replace("found", "[^0-9]", "")),
        "capitals": F.length(F.regexp_replace("found", "[^A-Z]", "")),
        "blanks": F.length(F.regexp_replace("found", "[^ -]", "")),
        "characters": F.size(F.array_distinct(F.split("found", ""))),
        "first": F.ascii("found"),
        "quoted": F.col("before").rlike("[\"']\\z"),
        "assigned": F.col("before").rlike(r"[=:]\W*\z"),
        "after_word": F.col("before").rlike(r"[a-z] \z"),
    }


def passes_checksum(digits: Column) -> Column:
    """The Luhn check: every second digit from the right is doubled, less 9 if over 9."""
    at = lambda i: F.substr(F.reverse(digits), i, F.lit(1)).cast("int")
    value = lambda i: F.when(i % 2 == 1, at(i)).otherwise(at(i) * 2 - F.when(at(i) > 4, 9).otherwise(0))
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, i: total + value(i)) % 10 == 0


def _valid() -> Column:
    digits = F.regexp_replace("found", "[^0-9]", "")
    card = F.when(F.length(digits).between(12, 19), passes_checksum(digits)).otherwise(False)
    return (F.when(F.col("kind") == "ip", F.col("found").rlike(rf"\A{OCTET}(?:\.{OCTET}){{3}}\z"))
            .when(F.col("kind") == "card", card)
            .when(F.col("kind") == "phone", F.length(digits).between(9, 15)).otherwise(True))


def _matches(kind: str) -> Column:
    """All matches of a pattern with the gap before each, whose lengths give the positions."""
    pattern = F.lit(PATTERNS[kind])
    found = F.regexp_extract_all("text", pattern, F.lit(0))
    gaps = F.slice(F.split("text", PATTERNS[kind], -1), F.lit(1), F.size(found))
    pairs = F.transform(F.arrays_zip(found.alias("found"), gaps.alias("gap")), lambda m, i: F.struct(
        F.lit(kind).alias("kind"), i.alias("i"), F.length(m["gap"]).alias("gap"),
        F.right(m["gap"], F.lit(CONTEXT)).alias("before"), m["found"].alias("found")))
    return F.when(F.regexp_like("text", pattern), pairs)


def propose_spans(documents: DataFrame) -> DataFrame:
    """Every match of every pattern with its position and validity, and per document one row without a kind."""
    whole = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.monotonically_increasing_id().alias("row"))
    none = F.array(F.struct(*(F.lit(None).cast(t).alias(n) for n, t in (
        ("kind", "string"), ("i", "int"), ("gap", "int"), ("before", "string"), ("found", "string")))))
    matches = F.flatten(F.filter(F.array(none, *map(_matches, KINDS)), lambda x: x.isNotNull()))
    rows = whole.select("row", "doc_id", F.explode(matches).alias("m")).select("row", "doc_id", "m.*")
    so_far = Window.partitionBy("row", "kind").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.length("found")).over(so_far)
    return rows.select("row", "doc_id", "kind", "before", "found", (end - F.length("found")).alias("start"),
                       end.alias("end"), F.when(F.col("kind").isNotNull(), _valid()).alias("valid"))


def _score(candidates: DataFrame) -> DataFrame | None:
    """Candidates whose score reaches the threshold of their kind, or None if there is nothing to learn from."""
    known = F.when(F.col("kind") == "secret", F.col("before").rlike(NAMED)).otherwise(F.col("valid"))
    rows = candidates.select("*", *(value.cast("double").alias(f"f_{name}") for name, value in features().items()),
                             known.cast("double").alias("label"))
    rows = VectorAssembler(inputCols=[f"f_{name}" for name in features()], outputCol="features").transform(rows)
    examples = materialize(rows.select(
        "kind", "features", "label", (F.pmod(F.xxhash64("found"), F.lit(4)) == 0).alias("held_out")), "pii-examples")
    if examples.filter("NOT held_out").select("label").distinct().count() < 2:
        return None
    model = GBTClassifier(maxIter=10, maxDepth=3, seed=1).fit(examples.filter("NOT held_out"))
    percent = F.floor(vector_to_array("probability")[1] * 100).cast("int")
    bins = model.transform(examples.filter("held_out")).groupBy("kind", percent.alias("percent")).agg(
        F.sum("label").alias("true"), F.count(F.lit(1)).alias("all"))
    above = Window.partitionBy("kind").orderBy(F.desc("percent"))
    # At most one row for each kind.
    limits = bins.withColumn("precision", F.sum("true").over(above) / F.sum("all").over(above)).filter(
        F.col("precision") >= PRECISION).groupBy("kind").agg(F.min("percent").alias("limit")).collect()
    chosen = F.lit(False)
    for row in limits:
        chosen = chosen | ((F.col("kind") == row["kind"]) & (F.col("score") >= row["limit"]))
    return model.transform(rows).withColumn("score", percent).filter(chosen).select(*candidates.columns, "score")


def find_spans(documents: DataFrame) -> DataFrame:
    """Spans of personal data as (row, doc_id, kind, start, end), and per document one row without a kind.

    Spans that the patterns find and check all stay. The trees add spans that
    overlap none of these, the better scored one where two of their own overlap.
    """
    proposed = materialize(propose_spans(documents), "pii-spans")
    checked = proposed.filter(F.col("kind").isNull() | (F.col("kind").isin(CHECKED) & F.col("valid")))
    added = _score(proposed.filter(F.col("kind").isin(*KINDS[4:])))
    spans = checked.select("row", "doc_id", "kind", "start", "end")
    if added is None:
        return spans
    both = spans.withColumn("score", F.lit(101)).unionByName(added.select(*spans.columns, "score"))
    order = Window.partitionBy("row").orderBy("start", F.desc("score"), "end")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    later = order.rowsBetween(1, Window.unboundedFollowing)
    fixed = F.col("score") == 101
    free = (F.coalesce(F.max(F.when(fixed, F.col("end"))).over(earlier), F.lit(0)) <= F.col("start")) & (
        F.coalesce(F.min(F.when(fixed, F.col("start"))).over(later), F.col("end")) >= F.col("end"))
    kept = both.withColumn("free", free).filter(fixed | F.col("free"))
    beaten = (F.lag("end").over(order) > F.col("start")) & (F.lag("score").over(order) >= F.col("score")) | (
        F.lead("start").over(order) < F.col("end")) & (F.lead("score").over(order) > F.col("score"))
    return kept.withColumn("beaten", F.coalesce(beaten, F.lit(False))).filter(fixed | ~F.col("beaten")).select(*spans.columns)


def redact(documents: DataFrame) -> DataFrame:
    """The documents with each span of personal data replaced by its kind in brackets; other columns stay.

    Spans belong to rows, so ids may be missing or repeat.
    """
    rows = number_rows(documents)
    order = Window.partitionBy("doc_id").orderBy("start", F.desc("end")).rowsBetween(Window.unboundedPreceding, -1)
    spans = find_spans(by_row(rows)).filter("kind IS NOT NULL").select("doc_id", "kind", "start", "end")
    apart = spans.withColumn("start", F.greatest("start", F.coalesce(F.max("end").over(order), F.lit(0)))).filter("start < end")
    lists = apart.groupBy(F.col("doc_id").alias("row")).agg(F.sort_array(F.collect_list(F.struct("start", "end", "kind"))).alias("spans"))
    # Written first, so that Spark knows how few spans there are and doesn't shuffle whole texts.
    lists = materialize(lists, "span-lists")
    text = F.col("document.text")
    def part(span: Column, i: Column) -> Column:
        begin = F.coalesce(F.get("spans", i - 1)["end"], F.lit(0))
        return F.concat(F.substr(text, (begin + 1).cast("int"), (span["start"] - begin).cast("int")), F.lit("["), F.upper(span["kind"]), F.lit("]"))
    rest = F.substr(text, (F.element_at("spans", -1)["end"] + 1).cast("int"))
    redacted = F.when(F.col("spans").isNull(), text).otherwise(F.concat(F.array_join(F.transform("spans", part), ""), rest))
    return rows.join(lists, "row", "left").select(F.col("document").withField("text", redacted).alias("document")).select("document.*")


def span_digests(documents: DataFrame) -> DataFrame:
    """Per document, counts of the checked kinds, a digest of their spans, and all spans as text."""
    number = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    written = F.concat_ws(":", "kind", "start", "end")
    item = F.when(F.col("kind").isNotNull(), F.struct("start", number.alias("n"), written.alias("written")))
    join = lambda spans: F.array_join(F.transform(F.sort_array(spans), lambda s: s["written"]), ",")
    return find_spans(documents).groupBy("row", "doc_id").agg(
        *(F.count_if(F.col("kind") == kind).alias(f"n_{kind}") for kind in CHECKED),
        F.sha2(join(F.collect_list(F.when(F.col("kind").isin(CHECKED), item))), 256).alias("base_sha256"),
        join(F.collect_list(item)).alias("spans"),
    ).drop("row")


def find_stored_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Find personal data in all stored documents."""
    return span_digests(spark.read.parquet(f"{folder}/documents.parquet"))
