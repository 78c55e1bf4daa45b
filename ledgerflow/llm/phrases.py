"""Find phrases whose words stand together far more often than chance, for each language.

A phrase cannot occur more often than its parts. So words are counted first, then pairs
of frequent words, then longer phrases made of frequent pairs. These passes count codes of
phrases, added up over the whole corpus, and the frequent ones set bits of a filter of
fixed size. The last pass counts the phrases with a set bit themselves, and only their
exact totals decide. Tasks work through their texts in small shares, so their memory
doesn't grow with the corpus.

Pieces end at punctuation and line breaks, and phrases never cross them. Null and empty
texts hold no words, a null language is ``und``, and repeated rows count again. An empty
table gives an empty result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.words import mix, slices
from ledgerflow.tables import materialize

LONGEST = 5
MIN_COUNT = 100
BEST = 2000
SHARE_BYTES = 8 << 20
FILTER_BITS = 1 << 27
SPLIT_BYTES = 1 << 20
ROWS_AT_ONCE = 1 << 16
# The lengths that each pass adds to the filter, first and last.
PASSES = ((1, 1), (2, 2), (3, LONGEST))

# Ends a piece. The byte never occurs in UTF-8 text, so no word can hold it.
END = b"\xff"
ENDS = bytes.maketrans(b".,;:!?\n\v\f\r", END * 10)

Keep = Callable[[int, np.ndarray], np.ndarray]


class _Numbers(dict):
    """Numbers words in the order in which they first occur."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


class Share:
    """The words of one language in part of the corpus, as numbers in text order; 0 ends a piece."""

    def __init__(self, lang: str) -> None:
        self.lang, self.numbers, self.runs = lang, _Numbers({END: 0}), []

    def add(self, texts: list[bytes]) -> None:
        marked = END.join([*texts, b""]).lower().translate(ENDS).replace(END, b" " + END + b" ")
        words = marked.split()
        self.runs.append(np.fromiter(map(self.numbers.__getitem__, words), np.int32, len(words)))

    def phrases(self, keep: Keep, longest: int = LONGEST) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Phrases that ``keep`` accepts by length and code, one length after the other.

        Gives the length and, per phrase, one position, the count and the code. A longer
        phrase is looked at only where its beginning and its end were accepted.
        """
        self.words = words = np.concatenate([*self.runs, np.zeros(1, np.int32)])
        word_codes = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in self.numbers), np.uint64, len(self.numbers))
        codes = np.full(1, xxhash.xxh3_64_intdigest(self.lang.encode()), np.uint64)
        accepted = np.where(words > 0, 0, -1).astype(np.int32)
        for length in range(1, longest + 1):
            at = np.flatnonzero(accepted >= 0 if length == 1 else (accepted[:-1] >= 0) & (accepted[1:] >= 0))
            if len(at) == 0:
                return
            keys = accepted[at].astype(np.int64) * len(self.numbers) + words[at + (length - 1)]
            order = np.argsort(keys)
            keys = keys[order]
            at = at[order]
            first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            counts = np.diff(np.append(first, len(keys)))
            one = at[first]
            codes = mix(codes[accepted[one]] ^ word_codes[words[one + (length - 1)]]) + np.uint64(length)
            kept = keep(length, codes)
            number = np.where(kept, np.cumsum(kept) - 1, -1).astype(np.int32)
            accepted = np.full(len(words), -1, np.int32)
            accepted[at] = np.repeat(number, counts)
            codes = codes[kept]
            yield length, one[kept], counts[kept], codes


def _shares(batches: Iterator[pa.RecordBatch]) -> Iterator[list[Share]]:
    """Cut a task's texts into shares of bounded size, each with one part per language."""
    size, parts = 0, {}
    for batch in slices(batches, size=SPLIT_BYTES):
        texts = defaultdict(list)
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
            if text:
                texts[lang].append(text)
                size += len(text)
        for lang, found in texts.items():
            parts.setdefault(lang, Share(lang)).add(found)
        if size >= SHARE_BYTES:
            yield list(parts.values())
            size, parts = 0, {}
    if parts:
        yield list(parts.values())


def _has_bit(bits: np.ndarray, codes: np.ndarray) -> np.ndarray:
    bit = codes % np.uint64(FILTER_BITS)
    return (bits[(bit >> np.uint64(3)).view(np.int64)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 > 0


def frequent_bits(texts: DataFrame, min_count: int) -> np.ndarray:
    """The filter: a bit for the code of every phrase that occurs often enough in all texts together."""
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for first, last in PASSES:
        def count(batches: Iterator[pa.RecordBatch], first: int = first, last: int = last) -> Iterator[pa.RecordBatch]:
            def keep(length: int, codes: np.ndarray) -> np.ndarray:
                return _has_bit(bits, codes) if length < first else np.ones(len(codes), bool)

            for parts in _shares(batches):
                for part in parts:
                    for length, _, counts, codes in part.phrases(keep, last):
                        for i in range(0, len(codes) if length >= first else 0, ROWS_AT_ONCE):
                            yield pa.RecordBatch.from_arrays(
                                [pa.array(codes[i:i + ROWS_AT_ONCE].view(np.int64)), pa.array(counts[i:i + ROWS_AT_ONCE])], names=["code", "a"])

        frequent = texts.mapInArrow(count, "code long, a long").groupBy("code").agg(F.sum("a").alias("a")).filter(F.col("a") >= min_count)
        # Spark numbers bits from 1 and buckets of 4096 bytes from 1; bits without a bucket stay unset.
        bit = F.col("code").bitwiseAND(FILTER_BITS - 1) + 1
        # Dealt by bucket first, so that each bucket's bits are put together only once.
        dealt = frequent.select(F.bitmap_bucket_number(bit).alias("bucket"), F.bitmap_bit_position(bit).alias("position")).repartition("bucket")
        found = dealt.groupBy("bucket").agg(F.bitmap_construct_agg("position").alias("bits"))
        added = bits.copy().reshape(-1, 4096)
        for row in found.toLocalIterator():
            added[row["bucket"] - 1] |= np.frombuffer(row["bits"], np.uint8)
        bits = added.reshape(-1)
    return bits


def count_phrases(documents: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """``lang``, ``phrase``, ``size`` in words and exact count ``a`` of all phrases that occur often enough.

    Single words are included. The row of size 0 counts all words of its language.
    """
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"))
    bits = frequent_bits(texts, min_count)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(part: Share, phrases: list, size: int, counts) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([
                pa.array([part.lang] * len(phrases), pa.string()), pa.array(phrases, pa.binary()).cast(pa.string()),
                pa.array([size] * len(phrases), pa.int32()), pa.array(counts, pa.int64())],
                names=["lang", "phrase", "size", "a"])

        for parts in _shares(batches):
            for part in parts:
                names = list(part.numbers)
                for size, at, counts, _ in part.phrases(lambda _, codes: _has_bit(bits, codes)):
                    for i in range(0, len(at), ROWS_AT_ONCE):
                        words = part.words[at[i:i + ROWS_AT_ONCE, None] + np.arange(size)].tolist()
                        yield rows(part, [b" ".join([names[w] for w in phrase]) for phrase in words], size, counts[i:i + ROWS_AT_ONCE])
                yield rows(part, [b""], 0, [np.count_nonzero(part.words)])

    counted = texts.mapInArrow(count, "lang string, phrase string, size int, a long")
    return counted.groupBy("lang", "phrase", "size").agg(F.sum("a").alias("a")).filter((F.col("a") >= min_count) | (F.col("size") == 0))


def _scored(counted: DataFrame) -> DataFrame:
    """Every candidate with the cut that gives it the lowest score."""
    part = counted.filter("size > 0").select("lang", "phrase", "a")
    totals = counted.filter("size = 0").select("lang", F.col("a").alias("n"))
    cuts = counted.filter("size > 1").select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).withColumn(
        "head", F.expr("substring_index(phrase, ' ', k)")).withColumn("tail", F.expr("substring(phrase, length(head) + 2)"))
    both = cuts.join(part.select("lang", F.col("phrase").alias("head"), F.col("a").alias("l")), ["lang", "head"]).join(
        part.select("lang", F.col("phrase").alias("tail"), F.col("a").alias("r")), ["lang", "tail"]).join(totals, "lang")
    wide = {name: f"cast({name} AS decimal(17, 0))" for name in "anlr"}
    score = F.expr(f"(1000 * ({wide['a']} * {wide['n']})) div ({wide['l']} * {wide['r']})")
    return both.groupBy("lang", "phrase", "size", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")).select(
        "lang", "phrase", "size", "a", "cut.l", "cut.r", "n", "cut.score")


def mine_phrases(documents: DataFrame, min_count: int = MIN_COUNT, best: int = BEST) -> DataFrame:
    """The ``best`` phrases of each language by how much more often they occur than their parts suggest.

    A phrase is scored at the cut into two parts that explains it best, by
    ``1000 * a * n / (l * r)``: ``a`` is its count, ``l`` and ``r`` those of the parts and
    ``n`` that of all words. A phrase that only ever occurs inside one longer phrase is left out.
    """
    counted = materialize(count_phrases(documents, min_count), "phrases")
    # A phrase never occurs less often than one that holds it, so equal counts mean that it never stands alone.
    inside = counted.filter("size > 2").select("lang", "a", F.explode(F.array(
        F.expr("substring_index(phrase, ' ', size - 1)"), F.expr("substring(phrase, locate(' ', phrase) + 1)"))).alias("phrase")).distinct()
    scored = _scored(counted).join(inside, ["lang", "phrase", "a"], "left_anti")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The best of 64 parts of a language first, so that no task ranks all its phrases.
    part = Window.partitionBy("lang", F.pmod(F.hash("phrase"), F.lit(64))).orderBy(*order)
    first = scored.withColumn("place", F.row_number().over(part)).filter(F.col("place") <= best)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")
    return first.select("lang", rank.alias("rank"), "phrase", "a", "l", "r", "n", "score").filter(F.col("rank") <= best)


def mine_stored_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The best phrases of each language in all stored documents."""
    return mine_phrases(spark.read.parquet(f"{folder}/documents.parquet"))
