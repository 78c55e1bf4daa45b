"""Name the main language of documents that may switch language midway.

A linear-chain conditional random field labels every word. Its features are the
word itself, its beginnings and endings and its byte trigrams, hashed into a table
of weights; learned transitions say how seldom the language changes from one word
to the next. Forward-backward gives each word's probability for each language, and
the language with the largest sum over the whole text names the document.

The field is fitted to a bounded sample of labelled documents. Their lines are
dealt into mixed chains, so that changes of language occur in training.

Texts that are null or hold no letter are ``und`` with score 0; so are all texts
where nothing is labelled. Ties go to the language first in the alphabet.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.words import Cache, mix, slices

SAMPLE_PER_LANGUAGE = 500
SAMPLE_CHARACTERS = 20_000
LINES_PER_CHAIN = 8
STEPS = 15

BUCKETS = 1 << 16
WIDTH = 24


@dataclass
class Field:
    """Weights by feature and language, and the probabilities of following languages."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray


def short_words(text: bytes) -> list[bytes]:
    """The words of a text; one over WIDTH bytes, as in scripts without blanks, is cut into several."""
    words = text.split()
    if max(map(len, words), default=0) <= WIDTH:
        return words
    return [word[i:i + WIDTH] for word in words for i in range(0, len(word), WIDTH)]


def word_features(words: list[bytes]) -> np.ndarray:
    """Feature numbers, one row per lower-case word of at most WIDTH bytes; 0 stands for none."""
    size = np.fromiter(map(len, words), np.int64, len(words))
    letters = np.array(words, f"S{WIDTH}").view(np.uint8).reshape(len(words), WIDTH).astype(np.uint64)
    row = np.arange(len(words))
    tail = [np.where(size > i, letters[row, np.maximum(size - 1 - i, 0)], 0) for i in range(3)]
    code = lambda kind, *parts: sum((p << np.uint64(8 * i) for i, p in enumerate(parts)), np.uint64(kind << 32))
    grams = code(1, letters[:, :-2], letters[:, 1:-1], letters[:, 2:])
    grams[letters[:, 2:] == 0] = 0
    whole = np.zeros(len(words), np.uint64)
    for i in range(WIDTH):
        whole = mix(whole ^ letters[:, i])
    single = [code(2, letters[:, 0]), code(3, letters[:, 0], letters[:, 1]), code(4, *letters[:, :3].T),
              code(5, tail[0]), code(6, *tail[:2]), code(7, *tail), whole]
    codes = np.column_stack([grams, *single])
    return np.where(codes == 0, 0, 1 + mix(codes) % np.uint64(BUCKETS - 1)).astype(np.int32)


def word_probabilities(scores: np.ndarray, sizes: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over chains that lie one after the other in ``scores``.

    Returns every word's language probabilities, and the expected transitions.
    All chains advance together, the longest first, so that those still running are a prefix.
    """
    likely = np.exp(scores - scores.max(axis=1, keepdims=True)) if len(scores) else scores
    order = np.argsort(-sizes, kind="stable")
    starts = (np.cumsum(sizes) - sizes)[order]
    running = len(sizes) - np.searchsorted(np.sort(sizes), np.arange(sizes.max(initial=0)), side="right")
    forward, backward = likely.copy(), np.ones_like(likely)
    for t, n in enumerate(running):
        at = starts[:n] + t
        now = likely[at] if t == 0 else likely[at] * (forward[at - 1] @ transitions)
        forward[at] = now / now.sum(axis=1, keepdims=True)
    for t in range(len(running) - 2, -1, -1):
        at = starts[:running[t + 1]] + t
        now = (likely[at + 1] * backward[at + 1]) @ transitions.T
        backward[at] = now / now.sum(axis=1, keepdims=True)
    both = forward * backward
    inner = np.ones(len(scores), bool)
    inner[starts[sizes[order] > 0]] = False
    after = np.flatnonzero(inner)
    pairs = forward[after - 1][:, :, None] * transitions * (likely[after] * backward[after])[:, None, :]
    expected = (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0) if len(after) else np.zeros_like(transitions)
    return both / both.sum(axis=1, keepdims=True), expected


def fit_field(texts: list[str], languages: list[str]) -> Field:
    """Fit the field to labelled texts by gradient steps on the likelihood of their languages."""
    names = sorted(set(languages))
    lines = [(line, names.index(lang)) for text, lang in zip(texts, languages) for line in text.encode().lower().split(b"\n")]
    random.Random(0).shuffle(lines)
    sizes = np.array([sum(len(short_words(line)) for line, _ in lines[i:i + LINES_PER_CHAIN]) for i in range(0, len(lines), LINES_PER_CHAIN)])
    words = [(word, lang) for line, lang in lines for word in short_words(line)]
    number = {word: i for i, word in enumerate(dict.fromkeys(word for word, _ in words))}
    features = word_features(list(number))
    at = np.array([number[word] for word, _ in words])
    truth = np.array([lang for _, lang in words])
    k = len(names)
    observed = np.bincount(at * k + truth, minlength=len(number) * k).reshape(-1, k)
    starts = np.zeros(len(at), bool)
    starts[(np.cumsum(sizes) - sizes)[sizes > 0]] = True
    inner = np.flatnonzero(~starts)
    changes = np.bincount(truth[inner - 1] * k + truth[inner], minlength=k * k).reshape(k, k) + 1.0
    weights, squares, moves = np.zeros((BUCKETS, k)), np.full((BUCKETS, k), 1e-6), np.zeros((k, k))
    for _ in range(STEPS):
        transitions = np.exp(moves - moves.max())
        marginals, expected = word_probabilities(weights[features].sum(axis=1)[at], sizes, transitions)
        missing = observed - np.column_stack([np.bincount(at, marginals[:, j], len(number)) for j in range(k)])
        slope = np.column_stack([np.bincount(features.ravel(), np.repeat(missing[:, j], features.shape[1]), BUCKETS) for j in range(k)])
        slope[0] = 0
        squares += slope ** 2
        weights += 0.3 * slope / np.sqrt(squares)
        moves += np.log(changes / (expected + 1.0)) / 2
    return Field(names, weights.astype(np.float32), np.exp(moves - moves.max()))


class WordScores(Cache):
    """The scores of words for each language, as bytes of 32-bit floats."""

    def of(self, words: list[bytes], weights: np.ndarray) -> np.ndarray:
        new = self.missing(words)
        for start in range(0, len(new), 20_000):
            part = new[start:start + 20_000]
            scores = weights[word_features(part)].sum(axis=1)
            self.update(zip(part, map(bytes, scores)))
        return np.frombuffer(b"".join(map(self.__getitem__, words)), np.float32).reshape(len(words), -1)


def _label(field: Field) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = WordScores()
        for batch in slices(batches):
            texts = [text if text and any(map(str.isalpha, text)) else "" for text in batch.column("text").to_pylist()]
            split = [short_words(text.encode().lower()) for text in texts]
            sizes = np.fromiter(map(len, split), np.int64, len(split))
            scores = cache.of([word for words in split for word in words], field.weights)
            marginals, _ = word_probabilities(scores, sizes, field.transitions)
            total = np.vstack([np.zeros(len(field.languages)), np.cumsum(marginals, axis=0, dtype=float)])
            ends = np.cumsum(sizes)
            shares = (total[ends] - total[ends - sizes]) / np.maximum(sizes, 1)[:, None]
            best = shares.argmax(axis=1)
            names = [field.languages[b] if n else "und" for b, n in zip(best, sizes)]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(names, pa.string()),
                pa.array(np.clip(shares[np.arange(len(best)), best], 0, 1)), pa.array(sizes)],
                names=["doc_id", "lang_pred", "score", "n_words"])
    return label


def detect_languages(documents: DataFrame, may_learn: Column) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``n_words`` of every document; a long word counts as several.

    The field learns from labelled documents for which ``may_learn`` holds, at most
    SAMPLE_PER_LANGUAGE each, of no more than SAMPLE_CHARACTERS.
    """
    labelled = documents.filter(may_learn & F.col("lang").isNotNull() & (F.length("text") <= SAMPLE_CHARACTERS))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    ranked = labelled.select("doc_id", "lang", F.row_number().over(order).alias("n"))
    sample = ranked.filter(F.col("n") <= SAMPLE_PER_LANGUAGE).select("doc_id").distinct()
    rows = labelled.join(F.broadcast(sample), "doc_id", "left_semi").select("text", "lang").collect()
    rows = [row for row in rows if row["text"].split()]
    if not rows:
        return documents.select("doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(0).cast("long").alias("n_words"))
    field = fit_field([row["text"] for row in rows], [row["lang"] for row in rows])
    return documents.select("doc_id", "text").mapInArrow(_label(field), "doc_id long, lang_pred string, score double, n_words long")


def detect_stored_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Name the language of all stored documents; a fifth of them is never learned from."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = detect_languages(documents, ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "n_words")
