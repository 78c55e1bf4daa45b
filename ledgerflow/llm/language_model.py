"""Score whole documents with a small gated recurrent language model.

The most frequent words are dealt by frequency into classes of equal size; all other
words share one more class, where each counts by its frequency. The model predicts a
word's class from its state and then the word within the class, so probabilities of
all words of all lengths add up to one. Scoring runs documents side by side in windows
of steps and carries their states from window to window, so every word is scored with
all that precede it.

The model starts from the word frequencies of all learning documents. All of them then
train it by truncated backpropagation, each in one of the rounds. Each task trains a copy on its own part of
a round's documents; after the round the copies are averaged by the number of words they have read.

Word counts cover all training documents. Those of rare words are joined, never held
in memory. Null and empty texts consist of the end token alone. Repeated rows are scored
each on their own, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.words import slices
from ledgerflow.tables import materialize

END = b""  # no word is empty
CLASS_WORDS, CLASSES = 48, 48
COMMON_WORDS = 50_000
STATE, WINDOW = 24, 16
LANES, WINDOWS_A_LANE = (32, 256), 16  # few lanes for little text, so that it still gives many updates
TASK_WORDS = 1_000_000  # a task with fewer words changes its copy of the model too little
RATES = (0.03, 0.015, 0.005)  # one for each round, which has documents of its own
WORDS_AT_ONCE = 1 << 16
WEIGHTS = "task long, weights binary, words long"


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()
    for batch in slices(batches):
        for text in batch.column("text").to_pylist():
            counts.update((text or b"").lower().split())
        counts[END] += batch.num_rows
        if len(counts) > 300_000:
            yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], names=["word", "n"])
            counts.clear()
    yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], names=["word", "n"])


class RecurrentModel:
    """A gated recurrent unit with a class-factored output over frequent words.

    ``mass`` has the frequency of each of these words and, last, that of all others together.
    """

    def __init__(self, mass: np.ndarray) -> None:
        words = len(mass) - 1
        rng, self.words, self.classes = np.random.default_rng(5), words, -(-words // CLASS_WORDS)
        small = lambda *shape: (rng.standard_normal(shape) * 0.1).astype(np.float32)
        self.p = {"E": small(words + 1, 3 * STATE), "U": small(STATE, 3 * STATE), "C": small(STATE, self.classes + 1),
                  "c": np.zeros(self.classes + 1, np.float32), "W": small(self.classes, STATE, CLASS_WORDS),
                  "w": np.zeros((self.classes, CLASS_WORDS), np.float32)}
        self.p["w"].reshape(-1)[:] = -1e9  # unused places of the last class stay so
        self.p["w"].reshape(-1)[:words] = np.log(mass[:words])
        self.p["c"][:] = np.log([*(mass[k:min(k + CLASS_WORDS, words)].sum() for k in range(0, words, CLASS_WORDS)), mass[words]])

    @property
    def weights(self) -> np.ndarray:
        return np.concatenate([part.ravel() for part in self.p.values()])

    @weights.setter
    def weights(self, values: np.ndarray) -> None:
        for name, part in self.p.items():
            self.p[name], values = values[:part.size].reshape(part.shape).astype(np.float32), values[part.size:]

    def step(self, ids: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, tuple]:
        own, past = self.p["E"][ids], state @ self.p["U"]
        gates = 1 / (1 + np.exp(-(own[:, :2 * STATE] + past[:, :2 * STATE])))
        keep, reset = gates[:, :STATE], gates[:, STATE:]
        new = np.tanh(own[:, 2 * STATE:] + reset * past[:, 2 * STATE:])
        return keep * state + (1 - keep) * new, (ids, state, past, keep, reset, new)

    def output(self, states: np.ndarray, ids: np.ndarray, slopes: dict | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Log probabilities of the next words; with ``slopes``, adds to them and returns those of the states."""
        def choose(x: np.ndarray, weights: np.ndarray, bias: np.ndarray, pick: np.ndarray) -> tuple[np.ndarray, np.ndarray | None]:
            scores = x @ weights
            scores += bias
            scores -= scores.max(axis=1, keepdims=True)
            rows = np.arange(len(x))
            picked = scores[rows, pick]
            likely = np.exp(scores, out=scores)
            total = likely.sum(axis=1, keepdims=True)
            logs = picked - np.log(total[:, 0])
            if slopes is None:
                return logs, None
            wrong = -likely / total
            wrong[rows, pick] += 1
            return logs, wrong
        kind = np.minimum(ids // CLASS_WORDS, self.classes)
        kind[ids == self.words] = self.classes
        logs, wrong = choose(states, self.p["C"], self.p["c"], kind)
        back = None
        if slopes is not None:
            back = wrong @ self.p["C"].T
            slopes["C"] += states.T @ wrong
            slopes["c"] += wrong.sum(axis=0)
        order = np.argsort(kind, kind="stable")
        edges = np.searchsorted(kind[order], np.arange(self.classes + 1))
        for k in np.flatnonzero(np.diff(edges)):
            at = order[edges[k]:edges[k + 1]]
            inner, wrong = choose(states[at], self.p["W"][k], self.p["w"][k], ids[at] - k * CLASS_WORDS)
            logs[at] += inner
            if slopes is not None:
                slopes["W"][k] += states[at].T @ wrong
                slopes["w"][k] += wrong.sum(axis=0)
                back[at] += wrong @ self.p["W"][k].T
        return logs, back

    def train(self, ids: np.ndarray, end: int, rate: float, moments: list[dict]) -> None:
        """Truncated backpropagation: windows follow each other in every lane, and states are carried on.

        ``moments`` holds the running means of slopes and of their squares for each update so far.
        """
        fewest, most = LANES
        lanes = min(max(fewest, min(most, len(ids) // (WINDOW * WINDOWS_A_LANE))), (len(ids) - 1) // WINDOW)
        if lanes < 1:
            return
        length = (len(ids) - 1) // lanes
        inputs, targets = (ids[i:i + length * lanes].reshape(lanes, length).T for i in (0, 1))
        if not moments:
            moments += [{"updates": 0}, *({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))]
        count, first, second = moments
        state = np.zeros((lanes, STATE), np.float32)
        for t in range(0, length - WINDOW + 1, WINDOW):
            count["updates"] += 1
            update = count["updates"]
            slopes, tape, states = {k: np.zeros_like(v) for k, v in self.p.items()}, [], []
            for i in range(t, t + WINDOW):
                state = np.where((inputs[i] == end)[:, None], 0, state).astype(np.float32)
                state, kept = self.step(inputs[i], state)
                tape.append(kept)
                states.append(state)
            backs = self.output(np.concatenate(states), targets[t:t + WINDOW].ravel(), slopes)[1].reshape(WINDOW, lanes, STATE)
            carried, own = np.zeros_like(state), []
            for (at, old, past, keep, reset, new), back in zip(tape[::-1], backs[::-1]):
                carried = carried + back
                raw_new = carried * (1 - keep) * (1 - new ** 2)
                raw_keep = carried * (old - new) * keep * (1 - keep)
                raw_reset = raw_new * past[:, 2 * STATE:] * reset * (1 - reset)
                own.append(np.hstack([raw_keep, raw_reset, raw_new]))
                inner = np.hstack([raw_keep, raw_reset, raw_new * reset])
                slopes["U"] += old.T @ inner
                carried = np.where((at == end)[:, None], 0, carried * keep + inner @ self.p["U"].T)
            read = inputs[t:t + WINDOW][::-1].ravel()
            order = np.argsort(read, kind="stable")
            used, firsts = np.unique(read[order], return_index=True)
            slopes["E"][used] = np.add.reduceat(np.concatenate(own)[order], firsts, axis=0)
            for k, slope in slopes.items():
                slope /= lanes * WINDOW
                first[k] += 0.1 * (slope - first[k])
                second[k] += 0.01 * (slope ** 2 - second[k])
                self.p[k] += rate * (first[k] / (1 - 0.9 ** update)) / (np.sqrt(second[k] / (1 - 0.99 ** update)) + 1e-8)

    def score(self, texts: list[np.ndarray], end: int) -> np.ndarray:
        """The log probability of each text, every one closed by the end token."""
        order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
        sizes = np.array([len(texts[i]) for i in order])
        words = np.concatenate([texts[i] for i in order])
        firsts = np.cumsum(sizes) - sizes
        total, state = np.zeros(len(texts)), np.zeros((len(texts), STATE), np.float32)
        last = np.full(len(texts), end)
        for start in range(0, int(sizes.max(initial=0)), 4 * WINDOW):
            states, targets, rows = [], [], []
            for t in range(start, min(start + 4 * WINDOW, int(sizes[0]))):
                n = int(np.searchsorted(-sizes, -t, side="left"))
                state = self.step(last[:n], state[:n])[0]
                last = words[firsts[:n] + t]
                states.append(state)
                targets.append(last)
                rows.append(np.arange(n))
            logs, _ = self.output(np.concatenate(states), np.concatenate(targets))
            total += np.bincount(np.concatenate(rows), logs, len(texts))
        out = np.zeros(len(texts))
        out[order] = total
        return out


def _learn(model: RecurrentModel, number: dict[bytes, int], rate: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    end = number.get(END, model.words)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read, waiting, moments = 0, [end], []
        for batch in slices(batches):
            for text in batch.column("text").to_pylist():
                waiting += [min(number.get(w, model.words), model.words) for w in (text or b"").lower().split()] + [end]
                if len(waiting) > WORDS_AT_ONCE:
                    model.train(np.array(waiting), end, rate, moments)
                    read, waiting = read + len(waiting) - 1, [end]
        model.train(np.array(waiting), end, rate, moments)
        read += len(waiting) - 1
        if read:
            yield _weights_batch(TaskContext.get().partitionId(), model.weights * float(read), read)
    return learn


def _weights_batch(task: int, weights: np.ndarray, words: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([task]), pa.array([weights.astype(np.float64).tobytes()], pa.binary()), pa.array([words])],
                                      names=["task", "weights", "words"])


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up weights, each already multiplied by its number of words."""
    total, words = np.zeros(1), 0
    for batch in batches:
        for weights, read in zip(batch.column("weights"), batch.column("words").to_pylist()):
            total, words = total + np.frombuffer(weights.as_buffer()), words + read
    if words:
        yield _weights_batch(0, total, words)


def train_model(model: RecurrentModel, number: dict[bytes, int], learnt: DataFrame, tokens: int) -> int:
    """Train on all ``learnt`` documents, which have ``tokens`` tokens; returns how many were read.

    The driver reads at most one sum of weights per shuffle partition.
    """
    turn, seen = F.pmod(F.xxhash64("doc_id", "text"), F.lit(len(RATES))), 0
    tasks = int(tokens / len(RATES) / TASK_WORDS) + 1
    for i, rate in enumerate(RATES):
        copies = learnt.filter(turn == i).select("text").coalesce(tasks).mapInArrow(_learn(model, number, rate), WEIGHTS)
        total, words = np.zeros(1), 0
        for row in copies.repartition("task").mapInArrow(_add, WEIGHTS).toLocalIterator():
            total, words = total + np.frombuffer(row["weights"]), words + row["words"]
        if words:
            model.weights = total / words
        seen += words
    return seen


def frequent_words(counts: DataFrame) -> list[tuple[bytes, int]]:
    """The words above a frequency that at most COMMON_WORDS of them reach, most frequent first."""
    level = F.floor(F.log2("n") * 16)
    room, lowest = COMMON_WORDS, None
    for row in counts.groupBy(level.alias("level")).agg(F.count(F.lit(1)).alias("words")).orderBy(F.desc("level")).collect():
        room -= row["words"]
        if room < 0:
            break
        lowest = row["level"]
    rows = [] if lowest is None else counts.filter(level >= lowest).collect()
    return sorted(((bytes(row["word"]), row["n"]) for row in rows), key=lambda word: (-word[1], word[0]))


def _score(model: RecurrentModel, number: dict[bytes, int], base: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    end = number.get(END, model.words)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            split = [[*(text or b"").lower().split(), END] for text in batch.column("text").to_pylist()]
            ids = [np.array([number.get(w, -1) for w in words]) for words in split]
            seen = [np.where((i < 0) | (i >= model.words), model.words, i) for i in ids]
            columns = [
                map(len, split), (int((i >= 0).sum()) for i in ids), (int((i == model.words).sum()) for i in seen),
                model.score(seen, end) / np.log(10), (float(base[i[i >= 0]].sum()) for i in ids),
                (float(base[i[(i >= 0) & (i < model.words)]].sum()) for i in ids),
                ([w for w, k in zip(words, i) if k < 0] for words, i in zip(split, ids))]
            types = [pa.int64()] * 3 + [pa.float64()] * 3 + [pa.list_(pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(list(c), t) for c, t in zip(columns, types))],
                                             names=["doc_id", "n_tokens", "known", "rest", "model", "base", "base_frequent", "rare"])
    return score


def score_documents(documents: DataFrame, may_learn: Column) -> DataFrame:
    """Per document: its tokens, the log10 probability by word frequency and by the model."""
    texts = documents.select("doc_id", F.col("text").cast("binary").alias("text"), may_learn.alias("learn"))
    learnt = texts.filter("learn").select("doc_id", "text")
    counts = materialize(learnt.select("text").mapInArrow(_count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    mass = tokens + 0.5 * (distinct + 1)
    common = frequent_words(counts)
    number = {word: i for i, (word, _) in enumerate(common)}
    weight = np.array([n + 0.5 for _, n in common])
    base = np.log10(weight / mass)
    named = weight[:CLASSES * CLASS_WORDS]
    rest_mass = mass - named.sum()
    model = RecurrentModel(np.append(named, rest_mass))
    train_model(model, number, learnt, tokens)
    scored = texts.select("doc_id", "text").mapInArrow(
        _score(model, number, base), "doc_id long, n_tokens long, known long, rest long, model double, base double, base_frequent double, rare array<binary>")
    # Ids may repeat or be null, so rare words find back to their text by a number of its own.
    scored = materialize(scored.withColumn("row", F.monotonically_increasing_id()), "scores")
    rare = scored.select("row", F.explode("rare").alias("word")).groupBy("row", "word").agg(F.count(F.lit(1)).alias("times"))
    n = F.coalesce("n", F.lit(0))
    found = rare.join(counts, "word", "left").groupBy("row").agg(
        F.sum(F.col("times") * F.log10((n + 0.5) / mass)).alias("rare_base"), F.sum(F.when(n > 0, F.col("times")).otherwise(0)).alias("rare_known"))
    whole = F.col("base") + F.coalesce("rare_base", F.lit(0.0))
    return scored.join(found, "row", "left").select(
        "doc_id", "n_tokens", (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), whole.alias("base_score"),
        (F.col("model") + whole - F.col("base_frequent") + F.col("rest") * float(np.log10(mass / rest_mass))).alias("score"))


def score_stored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score all stored documents; a fifth of them is never learned from."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    scored = score_documents(spark.read.parquet(f"{folder}/documents.parquet"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
