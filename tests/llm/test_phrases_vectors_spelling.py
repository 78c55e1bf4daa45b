"""Phrases, near vectors and spelling variants against brute force, on small rows made up here."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from ledgerflow.llm import near_vectors, phrases, spelling

DOCS = "doc_id long, text string, lang string, source string"


def ascii_lower(text: str) -> str:
    return text.encode().lower().decode()


def phrases_by_hand(rows, least, best):
    found, words = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split("[.,;:!?\n\v\f\r]", ascii_lower(text or "")):
            parts = re.findall("[^ \t]+", piece)
            words[lang or "und"] += len(parts)
            for size in range(1, 6):
                found[lang or "und"].update(" ".join(parts[i:i + size]) for i in range(len(parts) - size + 1))
    out = set()
    for lang, counts in found.items():
        candidates = {p: a for p, a in counts.items() if a >= least and " " in p}
        scored = []
        for phrase, a in candidates.items():
            if any(f" {phrase} " in f" {longer} " and b >= a for longer, b in candidates.items() if longer != phrase):
                continue
            parts = phrase.split(" ")
            cuts = [(counts[" ".join(parts[:k])], counts[" ".join(parts[k:])]) for k in range(1, len(parts))]
            score, k = min((1000 * a * words[lang] // (l * r), k) for k, (l, r) in enumerate(cuts))
            scored.append((-score, -a, phrase.encode(), *cuts[k]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:best], 1):
            out.add((lang, rank, phrase.decode(), -a, l, r, words[lang], -score))
    return out


@pytest.mark.parametrize("share_bytes", [64 << 20, 500])
def test_phrases(spark, monkeypatch, share_bytes):
    # Small shares make local counts matter: no phrase is frequent in all of them.
    monkeypatch.setattr(phrases, "SHARE_BYTES", share_bytes)
    draw = random.Random(3)
    words = ["New", "york", "of", "the", "é", "x y", "EU", "tax", "law", "🙂"]
    rows = [(" ".join(draw.choices(words, k=60)).replace("the of", "the, of"), draw.choice(["en", "de", None])) for _ in range(60)]
    rows += [(None, "en"), ("", None), ("New york tax law of, " * 40, "en"), ("alone", "fr"), rows[0], rows[0]]
    table = spark.createDataFrame([(i, text, lang, None) for i, (text, lang) in enumerate(rows)], DOCS).repartition(5)
    found = {tuple(r) for r in phrases.mine_phrases(table, min_count=12, best=30).collect()}
    assert found == phrases_by_hand(rows, 12, 30)


def test_rare_phrases_are_ruled_out_in_many_shares(spark, monkeypatch):
    # Far more shares than the wanted count: what occurs once in a share may still be rare in total.
    monkeypatch.setattr(phrases, "SHARE_BYTES", 20)
    rows = [("en", f"value added tax {i} of {i + 1000}".encode()) for i in range(60)]
    bits = phrases.frequent_bits(spark.createDataFrame(rows, "lang string, text binary").repartition(3), 12)
    # value, added, tax, of, value added, added tax, value added tax
    assert np.unpackbits(bits).sum() == 7


def test_no_phrases(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], DOCS)).count() == 0


def groups_by_hand(rows):
    def usable(v):
        return v is not None and len(v) > 0 and all(x is not None and np.isfinite(x) for x in v) and any(v)

    links = {i: set() for i in range(len(rows))}
    for i, (_, a) in enumerate(rows):
        for j, (_, b) in enumerate(rows[:i]):
            if usable(a) and usable(b) and len(a) == len(b) and np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b) >= 0.95:
                links[i].add(j)
                links[j].add(i)
    out = []
    for i in links:
        reached, open_ = {i}, [i]
        while open_:
            new = links[open_.pop()] - reached
            reached |= new
            open_ += new
        least = min(rows[j][0] for j in reached)
        out.append((rows[i][0], len(links[i]), least, rows[i][0] == least))
    return sorted(out)


@pytest.mark.parametrize("cell_vectors", [8192, 20])
def test_near_vectors(spark, monkeypatch, cell_vectors):
    # Small cells give many pivots, borders and tiles.
    monkeypatch.setattr(near_vectors, "CELL_VECTORS", cell_vectors)
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(12, 6))
    vectors = [(centres[i % 12] + draw.normal(size=6) * (0.02 if i % 3 else 0.4)) * draw.uniform(0.1, 9) for i in range(240)]
    vectors += [centres[0] + draw.normal(size=6) * 0.001 for _ in range(80)]
    rows = [(1000 - i, [float(np.float32(x)) for x in v]) for i, v in enumerate(vectors)]
    rows += [(1, None), (2, []), (3, [0.0] * 6), (4, [None, *rows[0][1][1:]]), (5, [float("nan")] * 6), (6, [float("inf")] * 6),
             (7, [1.0, 2.0]), (8, [2.0, 4.0]), (9, rows[0][1]), (9, rows[0][1])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(3)
    assert sorted(tuple(r) for r in near_vectors.link_vectors(table).collect()) == groups_by_hand(rows)


def test_no_vectors(spark):
    assert near_vectors.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def variants_by_hand(counts):
    out, forms = {}, {}
    for word, n in counts.items():
        around = [other for other in counts if near(word, other)]
        best = min(around, key=lambda other: (-counts[other], other), default=None)
        if best is not None and counts[best] >= 2 * n:
            forms[word] = best
        out[word] = (n, len(around), forms.get(word), counts.get(forms.get(word)))
    def root(word):
        return root(forms[word]) if word in forms else word
    return {(word, *rest, root(word)) for word, rest in out.items()}


def test_spelling_variants(spark):
    draw = random.Random(9)
    # Few letters and repeated beginnings, so that words have many near ones and grams grow long.
    words = {"".join(draw.choices(["ab", "aba", "cé", "b", "a"], k=draw.randint(3, 7)))[:12] for _ in range(700)}
    counts = {word: draw.choice([3, 4, 7, 20, 90]) for word in words if len(word) >= 5}
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert {tuple(r) for r in spelling.group_variants(table).collect()} == variants_by_hand(counts)
    assert spelling.group_variants(table.limit(0)).count() == 0


def test_words_are_counted_in_whole_texts(spark):
    texts = [None, "", "Händel HÄNDEL händel-händel", "Letters1letters_LETTERS", "four four four four", "twice twice", "x" * 9000, "x" * 9000, "x" * 9000]
    found = spelling.count_words(spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], DOCS)).collect()
    assert {tuple(r) for r in found} == {("händel", 3), ("letters", 3), ("x" * 9000, 3)}
