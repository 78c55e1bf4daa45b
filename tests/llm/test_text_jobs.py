"""Each text operator on small made-up rows: nulls, empty and short texts, copies and empty tables."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import (
    chat, decontamination, graph, language_model, near_duplicates, packing, pii, quality, url_filter,
)

DOCUMENTS = "doc_id long, text string, source string, lang string"


def made_up(seed: int, words: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefgh", k=5)) for _ in range(words)]


@pytest.fixture(scope="module")
def documents(spark):
    text = made_up(1, 120)
    changed = [*text[:60], "other", *text[61:]]
    rows = [(1, " ".join(text)), (2, " ".join(changed)), (3, " ".join(made_up(2, 80))), (4, None), (5, ""), (6, "two words")]
    return spark.createDataFrame([(i, t, "host", "en") for i, t in rows], DOCUMENTS).cache()


def test_near_duplicates_link(documents):
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates.group_documents(documents).collect()}
    assert got == {1: (116, 1), 2: (116, 1), 3: (76, 3), 4: (0, 4), 5: (0, 5), 6: (1, 6)}


def test_quality_counts(documents):
    assert quality.text_counts("a b c a b c\n\nx\nx") == (8, 8, 0, 3, 1, 6)
    got = {r["doc_id"]: r["base_failed"] for r in quality.judge_documents(documents).collect()}
    assert got == {1: False, 2: False, 3: False, 4: True, 5: True, 6: True}


def test_personal_data_is_redacted(spark):
    # Made-up addresses and numbers; the second card number fails its checksum.
    text = "é a@b.org, 10.0.0.1 and 4111 1111 1111 1111, 4111111111111112, 300.1.1.1"
    rows = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in pii.redact(rows).collect()}
    assert got == {1: "é [EMAIL], [IP] and [CARD], 4111111111111112, 300.1.1.1", 2: None}


def test_chat_round_trip(spark):
    # Made-up turns that imitate markup.
    said = [(1, 0, "user", "x\\<|im_end|>\n"), (1, 1, "assistant", "[INST]\\\\ </s>"), (1, 2, "user", None)]
    examples = chat.expand_replies(spark.createDataFrame(said, "conv_id long, turn long, role string, text string"))
    whole = examples.filter("complete").select(chat.parse_turns(F.col("text")).alias("turns")).first()["turns"]
    assert [(t["role"], t["text"]) for t in whole] == [(r, t or "") for *_, r, t in said]
    assert examples.count() == 2


def test_packs_are_full_and_keep_all_tokens():
    for histogram in ({1100: 1000}, {2048: 3}, {1500: 7, 600: 3}):
        slots = packing.pack_histogram(histogram)
        used = sum((last - first) * part for _, first, last, _, part, *_ in slots)
        assert used == sum(length * count for length, count in histogram.items())
        assert max(s[5] + s[2] - s[1] for s in slots) <= used / 2048 * 1.005 + 1
    assert packing.pack_histogram({}) == []


def test_url_rules_and_blocklist(spark):
    urls = ["http://A.org/x", "http://www.spam-farm.example.net/a", "http://a.com/de/?q", "no scheme", None]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["page_id"]: (r["host"], r["rule"], r["verdict"]) for r in url_filter.judge_urls(pages).collect()}
    assert got == {0: ("a.org", "org/", "allow"), 1: ("www.spam-farm.example.net", None, "block"),
                   2: ("a.com", "com/de/", "block"), 3: ("", None, "allow"), 4: ("", None, "allow")}


def test_word_frequency_scores_equal_a_direct_count(spark):
    texts = ["a b A c", None, "", " ".join(made_up(3, 400)), "a b A c", "unseen a", "b unknown"]
    ids = [1, 2, 3, 4, 1, 5, None]  # an id may repeat or be missing
    rows = spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string")
    learnt = [t for i, t in zip(ids, texts) if i != 5 and i is not None]
    counts = Counter(w for t in learnt for w in [*(t or "").lower().split(), ""])
    total, distinct = sum(counts.values()), len(counts)
    want = []
    for i, text in zip(ids, texts):
        words = [*(text or "").lower().split(), ""]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words)
        want.append((i or 0, len(words), sum(counts[w] > 0 for w in words), total, round(base, 6)))
    scored = language_model.score_documents(rows, F.coalesce(F.col("doc_id") != 5, F.lit(False))).collect()
    assert sorted((r["doc_id"] or 0, r["n_tokens"], r["n_known"], r["train_tokens"], round(r["base_score"], 6)) for r in scored) == sorted(want)
    assert all(r["score"] < 0 for r in scored)
    assert language_model.score_documents(rows.limit(0), F.lit(True)).count() == 0


def test_benchmark_items_are_found_also_reworded(spark):
    item, other = made_up(4, 40), made_up(5, 40)
    reworded = [w if i % 8 else "changed" for i, w in enumerate(item)]
    texts = [made_up(6, 300) + item + made_up(7, 90), made_up(8, 50) + reworded, made_up(9, 400), []]
    rows = [(i, " ".join(words)) for i, words in enumerate(texts)] + [(9, None)]
    items = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(other)), (3, None), (4, "")], "item_id long, text string")
    found = decontamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), items)
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(0, 1), (1, 1)}


def test_the_space_of_passages_takes_in_every_document(spark, monkeypatch):
    seen, fit = [], decontamination.fit_space

    def watched(texts, terms, weights, rank):
        seen.append(texts.count())
        space = fit(texts, terms, weights, rank)
        at = [[terms[w] for w in r["text"].split() if w in terms] for r in texts.collect()]
        passages_of = np.array([np.bincount(a[i:i + 48], minlength=len(terms)) for a in at for i in range(0, len(a), 48)]) * weights
        main = np.linalg.svd(passages_of, full_matrices=False)[2][:3]
        assert np.allclose(main @ space @ space.T, main, atol=1e-2)
        return space

    monkeypatch.setattr(decontamination, "fit_space", watched)
    item = made_up(4, 40)
    rows = [(i, " ".join(item[i % 7:i % 7 + i % 30])) for i in range(2500)] + [(2500, " ".join(item))]
    items = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    assert decontamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), items).count() > 0
    assert seen == [2502]


def test_the_language_model_reads_every_learning_document(spark):
    texts = spark.createDataFrame([(i, b"a b " * (i % 5)) for i in range(3000)], "doc_id long, text binary")
    tokens = sum(2 * (i % 5) + 1 for i in range(3000))
    model = language_model.RecurrentModel(np.array([0.4, 0.3, 0.2, 0.1]))
    assert language_model.train_model(model, {b"a": 0, b"b": 1, b"": 2}, texts, tokens) == tokens


def test_components_of_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(10, 30)]
    edges = [*chain, (50, 40), (50, 41), (50, 42), (7, 7), (60, 61), (61, 62), (62, 60), (60, 61), (5, 70), (71, 70)]
    found = {r["node"]: r["component"] for r in graph.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    want = {i: 10 for i in range(10, 31)} | {i: 40 for i in (40, 41, 42, 50)} | {i: 60 for i in (60, 61, 62)} | {i: 5 for i in (5, 70, 71)}
    assert found == want
    assert graph.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates_equal_brute_force(spark):
    rng, texts = random.Random(20), [made_up(21, 60)]
    for _ in range(60):  # made-up versions drift apart word by word
        words = list(rng.choice(texts))
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = rng.choice("xyz")
        texts.append(words)
    sets = [{tuple(words[i:i + 5]) for i in range(len(words) - 4)} for words in texts]
    group = list(range(len(sets)))
    for i, one in enumerate(sets):
        for j in range(i):
            if 100 * len(one & sets[j]) >= 75 * len(one | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    rows = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id long, text string")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates.group_documents(rows).collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert near_duplicates.group_documents(rows.limit(0)).count() == 0


def test_quality_of_repeated_rows_and_empty_tables(documents):
    # Repeated rows keep their own verdicts; an empty table gives an empty result.
    twice = documents.unionByName(documents)
    assert quality.judge_documents(twice).count() == 12
    assert quality.judge_documents(documents.limit(0)).count() == 0


def test_junk_on_good_hosts_is_rejected(spark):
    # Made-up junk: symbols between words, one line over and over, words run together.
    lines = [" ".join(made_up(i, 12)) for i in range(40, 46)]
    junk = ["# ".join(made_up(30, 90)), "\n".join([*lines, *lines[:1] * 3]), " ".join(w * 4 for w in made_up(31, 90))]
    texts = junk + [" ".join(made_up(i, 90)) for i in range(50, 80)]
    rows = spark.createDataFrame([(i, t, "host", "en") for i, t in enumerate(texts)], DOCUMENTS)
    got = quality.judge_documents(rows).collect()
    assert not any(r["base_failed"] for r in got)
    assert {r["doc_id"] for r in got if not r["kept"]} == {0, 1, 2}


def test_plain_benchmark_item_between_rare_ones_is_found(spark):
    rng, common = random.Random(150), made_up(151, 60)
    before, plain, after = made_up(152, 42), common[:16], made_up(153, 40)
    texts = [before + plain + after, *(rng.sample(common, 40) for _ in range(60))]
    rows = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id long, text string")
    items = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate([before, plain, after])], "item_id long, text string")
    found = decontamination.find_leaks(rows, items).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(0, 0), (0, 1), (0, 2)}
