"""Group the words of a corpus that differ by one letter.

Words are found as candidates through grams of variable length. A gram dictionary holds
every longer gram that is frequent among the words. From the beginning of each third of
a word, the longest gram is taken that the dictionary knows, or two letters. Frequent
beginnings thus lead to longer, rarer grams, and no list of words grows much longer than the
others. A gram is chosen by the letters of its third alone, so one changed letter touches
one of the three grams at most. The lists of the other two are merged: words that share both are
compared letter by letter.

A word is a run of Latin letters, with A to Z lower-cased. Each word is led to its usual
form: the most frequent near word, if that is at least twice as frequent. Null texts hold no
words, repeated rows count again, and an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.words import CACHED_WORDS, slices
from ledgerflow.tables import materialize

MIN_LETTERS = 5
MIN_COUNT = 3
SHORTEST, LONGEST = 2, 8

# The dictionary is made from a sample of this many words, of which a frequent gram needs
# LEAST_WORDS. It only decides how words are cut; all words are indexed and compared.
SAMPLED_WORDS, LEAST_WORDS = 100_000, 8

# Runs of letters too short to be compared are passed over while reading.
WORD = re.compile(f"[a-zÀ-ÿ]{{{MIN_LETTERS},}}")


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

    counts = Counter()
    for batch in slices(batches):
        for text in batch.column("text").to_pylist():
            if text:
                counts.update(WORD.findall(text.lower().decode()))
        if len(counts) > CACHED_WORDS:
            yield rows()
            counts.clear()
    yield rows()


def count_words(documents: DataFrame) -> DataFrame:
    """``word`` and ``n``, its occurrences, for all words long and frequent enough to compare."""
    found = documents.select(F.col("text").cast("binary").alias("text")).mapInArrow(_count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= MIN_COUNT)


def frequent_grams(words: DataFrame) -> dict[str, int]:
    """The gram dictionary: every gram that is frequent in a sample of the words, with the places that hold it."""
    share = min(1.0, SAMPLED_WORDS / max(1, words.count()))
    sample = words.filter(F.pmod(F.xxhash64("word"), F.lit(1 << 30)) < int(share * (1 << 30)))
    marked = sample.select(F.concat(F.lit("^"), "word", F.lit("$")).alias("marked"))
    places = marked.select("marked", F.explode(F.sequence(F.lit(1), F.length("marked") - 1)).alias("at"))
    grams = places.select(F.explode(F.array(*(
        F.when(F.col("at") + size <= F.length("marked") + 1, F.substring("marked", F.col("at"), F.lit(size)))
        for size in range(SHORTEST, LONGEST + 1)))).alias("gram"))
    counted = grams.filter("gram IS NOT NULL").groupBy("gram").count().filter(F.col("count") >= LEAST_WORDS)
    return {row["gram"]: row["count"] for row in counted.collect()}


def gram_at(marked: str, start: int, end: int, grams: dict[str, int]) -> str:
    """The longest known gram at ``start`` that doesn't reach beyond ``end``."""
    stop = start + SHORTEST
    while stop < end and marked[start:stop + 1] in grams:
        stop += 1
    return marked[start:stop]


def gram_pairs(word: str, more: int, grams: dict[str, int]) -> list[str]:
    """Pairs of a word's grams, named so that two words that differ by one letter share at least one.

    With ``more`` 0 the partner has the same length. With ``more`` 1 it is a letter
    shorter: the word is divided like the partner, and what follows the added letter lies one place on.
    """
    marked = f"^{word}$"
    size = len(marked) - more
    ends = [0, size // 3, 2 * size // 3, size]
    first, second = gram_at(marked, 0, ends[1], grams), gram_at(marked, ends[1], ends[2], grams)
    later, last = second, gram_at(marked, ends[2] + more, size + more, grams)
    if more:
        later = gram_at(marked, ends[1] + 1, ends[2] + 1, grams)
    return [f"{size} {first} {second} ", f"{size} {first}  {last}", f"{size}  {later} {last}"]


def near_words(words: DataFrame) -> DataFrame:
    """Pairs ``a`` and ``b`` of words that differ by one inserted, deleted or replaced letter, each pair once."""
    grams = frequent_grams(words)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("word").to_pylist()
            letters = [sum({1 << (ord(letter) % 63) for letter in word}) for word in texts]
            for more in (0, 1):
                pairs = [gram_pairs(word, more, grams) for word in texts]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("word"), pa.array(letters, pa.int64()), pa.array([more] * len(texts), pa.int32()),
                     pa.array(pairs, pa.list_(pa.string()))], names=["word", "letters", "more", "pairs"])

    cuts = materialize(words.select("word").mapInArrow(cut, "word string, letters long, more int, pairs array<string>"), "word-grams")
    lists = cuts.select(F.col("word").alias("b"), F.col("letters").alias("b_letters"), "more", F.explode("pairs").alias("pair"))
    asked = cuts.filter("more = 0").select(F.col("word").alias("a"), F.col("letters").alias("a_letters"), F.explode("pairs").alias("pair"))
    # One changed letter takes at most one kind of letter away and brings one in; few other candidates pass that.
    alike = F.bit_count(F.col("a_letters").bitwiseXOR(F.col("b_letters"))) <= 2
    return asked.join(lists, "pair").filter(alike & ((F.col("more") == 1) | (F.col("a") < F.col("b")))).filter(
        F.levenshtein("a", "b", 1) == 1).select("a", "b").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """Follow each word's form to the last one; every pass doubles the steps taken."""
    roots = materialize(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "word-roots")
    while roots.filter("moved").limit(1).count():
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = materialize(roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
    return roots.select("word", "root")


def group_variants(words: DataFrame) -> DataFrame:
    """For every row of ``word`` and ``n``: its near words' number, its usual form and the root of its group.

    ``form`` is null where no near word is at least twice as frequent. ``root`` follows the
    forms to the last; a word without a form is its own root.
    """
    words = materialize(words.select("word", "n"), "words")
    pairs = near_words(words)
    both = pairs.select(F.explode(F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near")),
                                          F.struct(F.col("b").alias("word"), F.col("a").alias("near")))).alias("p")).select("p.*")
    known = both.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = known.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    usual = -F.col("best.less") >= 2 * F.col("n")
    formed = materialize(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("best.near")).alias("form"),
        F.when(usual, -F.col("best.less")).alias("form_n")), "word-forms")
    roots = _roots(formed.filter("form IS NOT NULL"))
    return formed.join(roots, "word", "left").select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
