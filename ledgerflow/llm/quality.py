"""Keep or reject documents by rules on their text and by how their host does on them.

A document that fails any rule is rejected on its own. Beyond that, every rule's
failures are counted per host. A host with few documents says little by itself, so
its failure rate is shrunk towards that of all hosts by a beta prior fitted to them.
Where a host fails a rule much more often than hosts do on the whole, its documents are
held to a stricter form of that rule. A host is rejected, with all its documents, when its
shrunk rate says that most of what it publishes fails.

Null and empty texts have no words and fail. Documents without a host form one
host of their own, judged like the others. An empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.words import slices
from ledgerflow.tables import materialize

MIN_WORDS = 50
MAX_REPEATED = 0.5
MAX_SYMBOLS_PER_WORD = 0.3
MAX_DUPLICATE_LINES = 0.3
MEAN_WORD_LENGTH = (2.0, 15.0)
MAX_HOST_RATE = 0.5

# A host that fails a rule this many times as often as all hosts do has the rule's limit tightened by STRICTER.
MUCH_MORE_OFTEN = 2.0
STRICTER = 1.5

SYMBOLS = "#*$%&|<>"
WINDOW = 3

COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]


def repeated_words(words: list) -> int:
    """Words inside a run of three that the text has twice or more."""
    runs = list(zip(words, words[1:], words[2:]))
    seen = Counter(runs)
    if len(seen) == len(runs):
        return 0
    count = covered = 0
    for i, run in enumerate(runs):
        if seen[run] > 1:
            count += i + WINDOW - max(i, covered)
            covered = i + WINDOW
    return count


def text_counts(text: str) -> tuple[int, ...]:
    """The figures of one text, in the order of COUNTS."""
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
    return (len(words), len(b"".join(words).decode()), sum(map(text.count, SYMBOLS)),
            len(lines), len(lines) - len(set(lines)), repeated_words(words))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        counts = zip(*(text_counts(text or "") for text in batch.column("text").to_pylist()))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("source"), *(pa.array(c, pa.int64()) for c in counts)],
            names=["doc_id", "source", *COUNTS])


def measure_texts(documents: DataFrame) -> DataFrame:
    """Per document: its host and the figures that the rules need, over the whole text."""
    rows = documents.select("doc_id", "source", "text")
    return rows.mapInArrow(_measure, "doc_id long, source string, " + ", ".join(f"{c} long" for c in COUNTS))


def rule_failures(strictness: float = 1.0) -> dict[str, F.Column]:
    """Each rule as a condition that holds where a document fails it."""
    words = F.col("n_words")
    shortest, longest = MEAN_WORD_LENGTH
    return {
        "short": words < MIN_WORDS * strictness,
        "repetitive": F.col("n_repeat_words") > MAX_REPEATED / strictness * words,
        "symbols": F.col("n_symbols") > MAX_SYMBOLS_PER_WORD / strictness * words,
        "duplicate_lines": F.col("n_dup_lines") > MAX_DUPLICATE_LINES / strictness * F.col("n_lines"),
        "word_length": ~F.col("word_chars").between(words * shortest * strictness, words * longest / strictness),
    }


def host_rates(measured: DataFrame) -> DataFrame:
    """Per host and rule, the failure rate shrunk by a beta prior, and the ``mean`` rate of all documents.

    The prior has the mean and the spread of the hosts' own rates, less the
    spread that chance alone gives to hosts of their size.
    """
    rules = rule_failures()
    counts = measured.groupBy("source").agg(
        F.count(F.lit(1)).alias("documents"), *(F.count_if(fails).alias(rule) for rule, fails in rules.items()))
    long = counts.unpivot(["source", "documents"], list(rules), "rule", "failures")
    rate = F.col("failures") / F.col("documents")
    prior = long.groupBy("rule").agg(
        (F.sum("failures") / F.sum("documents")).alias("mean"), F.coalesce(F.var_samp(rate), F.lit(0.0)).alias("spread"),
        F.avg(1 / F.col("documents")).alias("chance"))
    even = F.col("mean") * (1 - F.col("mean"))
    # Hosts that differ by no more than chance are worth as much as a thousand documents of the mean.
    weight = F.greatest(F.lit(1.0), F.least(F.lit(1000.0), even / F.greatest(
        F.col("spread") - even * F.col("chance"), F.lit(1e-9)) - 1))
    shrunk = (F.col("failures") + F.col("mean") * F.col("weight")) / (F.col("documents") + F.col("weight"))
    return long.join(F.broadcast(prior.withColumn("weight", weight)), "rule").select(
        "source", "rule", "documents", "mean", shrunk.alias("rate"))


def judge_documents(documents: DataFrame) -> DataFrame:
    """The figures of every document with ``base_failed``, ``host_rate`` and ``kept``.

    ``base_failed`` tells whether a document is too short or mostly repeats itself.
    ``host_rate`` is the host's worst shrunk rate over the rules. Documents are kept
    that fail no rule, nor the stricter form of one that their host often fails, and whose host isn't rejected.
    """
    measured = materialize(measure_texts(documents), "text-counts")
    often = F.col("rate") > MUCH_MORE_OFTEN * F.col("mean")
    hosts = host_rates(measured).groupBy("source").agg(
        F.max("rate").alias("host_rate"), F.collect_set(F.when(often, F.col("rule"))).alias("often_failed"))
    rules = rule_failures()
    strict = (F.array_contains("often_failed", rule) & fails for rule, fails in rule_failures(STRICTER).items())
    failed = reduce(or_, [*rules.values(), *strict])
    return measured.alias("d").join(hosts.alias("h"), F.expr("d.source <=> h.source")).select(
        "doc_id", *COUNTS, (rules["short"] | rules["repetitive"]).alias("base_failed"), "host_rate",
        (~failed & (F.col("host_rate") <= MAX_HOST_RATE)).alias("kept"))


def judge_stored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Judge all stored documents by the rules and their hosts."""
    return judge_documents(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host_rate")
