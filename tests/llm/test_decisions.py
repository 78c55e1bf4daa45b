"""Cases in which a method decides, and decisions for rows whose ids are missing or repeat."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerflow.llm import language, language_model, packing, pii, quality
from tests.llm.test_text_jobs import DOCUMENTS, made_up


def _with_repeats(seed: int, words: int, repeated: int) -> str:
    """A made-up text in which ``repeated`` words stand in runs that occur twice."""
    half = made_up(seed + 1000, repeated // 2)
    return " ".join([*made_up(seed, words - 2 * len(half)), *half, *half])


def test_a_host_that_often_fails_a_rule_is_held_to_a_stricter_one(spark):
    rows = [(i, _with_repeats(i, 100, 80 if i < 10 else 0), "bad", "en") for i in range(60)]
    rows += [(100 + i, _with_repeats(100 + i, 100, 0), "good", "en") for i in range(300)]
    rows += [(500, _with_repeats(500, 100, 40), "bad", "en"), (501, _with_repeats(501, 100, 40), "good", "en")]
    kept = {r["doc_id"]: r["kept"] for r in quality.judge_documents(spark.createDataFrame(rows, DOCUMENTS)).collect()}
    assert (kept[500], kept[501]) == (False, True)
    assert sorted(i for i, k in kept.items() if not k) == [*range(10), 500]


def test_long_words_count_whole_and_numerals_are_no_letters(spark):
    # Made-up languages that use different letters.
    rows = [(i, " ".join(made_up(i, 40)), "h", "one") for i in range(20)]
    rows += [(20 + i, " ".join(made_up(i, 40)).translate(str.maketrans("abcdefgh", "qrstuvwx")), "h", "two") for i in range(20)]
    middle = "abcd" + "".join(made_up(77, 600)).translate(str.maketrans("abcdefgh", "qrstuvwx")) + "abcd"
    rows += [(100, middle, "h", None), (101, "½ ² 12", "h", None), (102, None, "h", None), (103, "", "h", None)]
    found = language.detect_languages(spark.createDataFrame(rows, DOCUMENTS), F.lit(True)).collect()
    got = {r["doc_id"]: r["lang_pred"] for r in found}
    assert [got[i] for i in (100, 101, 102, 103)] == ["two", "und", "und", "und"]
    assert sum(got[i] == ("one" if i < 20 else "two") for i in range(40)) >= 38


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")
def test_pieces_hold_the_ids_of_whole_texts(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    texts = ["İ. a", "A, b.\nC.d  e", "", None, "1.5, x. ½. _. é. ß. \t. 中文。 ok", " ".join(made_up(1, 3000)), "É. İstanbul, İ, x"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = packing.pack_documents(rows, path).orderBy("doc_id", "start").collect()
    tokenizer = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_TOKEN], "<u4").tobytes()
        assert zlib.crc32(b"".join(bytes(p["ids"]) for p in pieces if p["doc_id"] == i)) == zlib.crc32(ids), text
    assert packing.pack_documents(rows.limit(0), path).isEmpty()


def test_numbers_that_fail_the_checksum_stay(spark):
    # Made-up numbers; only the first passes the checksum.
    rows = [(i, f"order {4111111111111111 + i} paid") for i in range(40)]
    got = pii.span_digests(spark.createDataFrame(rows, "doc_id long, text string")).filter("spans <> ''").collect()
    assert {r["spans"].split(":")[0] for r in got} == {"card"} and 0 in {r["doc_id"] for r in got}
    assert sum(r["n_card"] for r in got) == len(got)


def test_spans_are_cut_from_their_own_row(spark):
    # Made-up addresses in rows that share an id or have none.
    rows = [(1, "write to a@b.org now", "x"), (1, "nothing personal here at all", "y"), (None, "c@d.org", "z"), (None, None, "n")]
    table = spark.createDataFrame(rows, "doc_id long, text string, spans string").withColumn("row", F.lit("kept")).withColumn("document", F.lit(1))
    got = {(r["doc_id"], r["text"], r["spans"], r["row"], r["document"]) for r in pii.redact(table).collect()}
    assert got == {(i, t, s, "kept", 1) for i, t, s in [
        (1, "write to [EMAIL] now", "x"), (1, "nothing personal here at all", "y"), (None, "[EMAIL]", "z"), (None, None, "n")]}


def test_stages_decide_by_row(spark):
    good, other, third = (" ".join(made_up(seed, 120)) for seed in (1, 2, 3))
    rows = [(1, good, "h", "en"), (1, good, "h", "en"), (2, other, "h", "en"), (2, "short", "h", "en"), (None, third, "h", "en")]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    kept = corpus_pipeline.keep_good(spark, docs, "")
    assert sorted(r["text"] for r in kept.collect()) == sorted([good, good, other, third])
    assert kept.columns == docs.columns
    distinct = corpus_pipeline.keep_distinct(spark, kept, "")
    assert sorted(r["text"] for r in distinct.collect()) == sorted([good, other, third])
    assert corpus_pipeline.keep_distinct(spark, docs.limit(0), "").isEmpty()


def test_stages_do_not_shuffle_texts_to_choose_documents(spark):
    docs = spark.createDataFrame([(i, " ".join(made_up(i, 120)), "h", "en") for i in range(20)], DOCUMENTS)
    for stage in (corpus_pipeline.keep_good, corpus_pipeline.keep_distinct):
        chosen = stage(spark, docs, "")
        assert "SortMergeJoin" not in chosen._jdf.queryExecution().executedPlan().toString()
        assert chosen.count() == 20


def test_the_model_learns_word_order_from_all_tasks(spark):
    # Made-up texts: words follow each other in a fixed order, from any start, so frequencies alone tell nothing.
    words = [f"w{i}" for i in range(20)]
    rows = [(i, " ".join(words[(i + k) % 20] for k in range(100 + i % 7))) for i in range(1200)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    scored = language_model.score_documents(documents, F.col("doc_id") % 5 != 0).filter("doc_id % 5 = 0").agg(
        F.sum("score").alias("score"), F.sum("base_score").alias("base")).first()
    assert scored["score"] > 0.5 * scored["base"]


def test_frequent_words_are_those_above_a_frequency(spark, monkeypatch):
    counts = spark.createDataFrame([(f"w{i}".encode(), 2 ** (i % 10)) for i in range(100)], "word binary, n long")
    monkeypatch.setattr(language_model, "COMMON_WORDS", 35)
    found = language_model.frequent_words(counts)
    assert [n for _, n in found] == [512] * 10 + [256] * 10 + [128] * 10
    assert language_model.frequent_words(counts.limit(0)) == []


def test_secrets_are_learned_from_all_spans(spark, monkeypatch):
    read = []

    class Trees:
        def __init__(self, **_):
            pass

        def fit(self, examples):
            read.append(examples.count())
            raise StopIteration

    monkeypatch.setattr(pii, "GBTClassifier", Trees)
    # Made-up codes, half of them assigned to a name.
    spans = spark.range(30_000).selectExpr(
        "id AS row", "id AS doc_id", "'secret' AS kind", "if(id % 2 = 0, 'token=', 'x ') AS before",
        "concat('abcdefghijkl', id + 100000) AS found", "0L AS start", "18L AS end", "true AS valid")
    with pytest.raises(StopIteration):
        pii._score(spans)
    assert read[0] > 22_000
