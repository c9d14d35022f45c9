"""Scoring texts with a log-bilinear language model.

Words are counted over all training documents. The most frequent ones are symbols of their own, more of them
the larger the corpus; every other word belongs to one of a fixed number of classes by its last two bytes.
The model guesses a vector for the next symbol as a sum of the linearly mapped vectors of the two symbols before it.
It is trained by noise-contrastive estimation over all training texts: each task trains on its rows, and the
parameters are averaged by the number of tokens.

Symbols of similar frequency form groups; both their number and their size follow the square root of all. The probability of a symbol is that of its
group after the context, times its own within the group after the context. So batched matrix products over the groups,
and over the members of one group, normalise it exactly at a cost that grows with the square root of the vocabulary only.
A rare word's probability is that of its class times its smoothed share of the class.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.llm.common import checkpointed, key_remainder, lists, map_batches, read
from tabml.llm.words import Words, mix, word_slices

#: Symbol 0 ends a text; then come the classes, then the words with a vector of their own.
CLASSES = 128
OWN = CLASSES + 1
#: Own words for each cube root of the training tokens, and the fewest to have.
OWN_WORDS, LEAST_OWN = 5, 1024
#: Words whose counts every task holds; the counts of all others are joined.
FREQUENT = 1 << 18
SIZE, BATCH, ROUNDS = 24, 2048, 2
#: Groups drawn as noise for a batch, and members drawn from each group.
NOISE, MEMBER_NOISE = 32, 8
#: Training tasks for each core: every task returns all parameters, so their number must not grow with the corpus.
TASKS_PER_CORE = 4
SMOOTH = 0.1


def _word_class(words: Words) -> np.ndarray:
    """A word's class: a hash of its last two bytes, A-Z in lower case."""
    last = words.data[words.end - 1].astype(np.uint64)
    before = np.where(words.end - words.start > 1, words.data[np.maximum(words.end - 2, 0)], 0).astype(np.uint64)
    last, before = (b + np.where((b >= 65) & (b <= 90), np.uint64(32), np.uint64(0)) for b in (last, before))
    return (mix(last * np.uint64(256) + before) % np.uint64(CLASSES)).astype(np.int64)


def count_words(docs: DataFrame) -> DataFrame:
    """How often each word of `docs` (text) occurs: (word, class, n). Words are 64-bit hashes."""

    def count(batch: pa.RecordBatch) -> dict:
        found = [np.stack([w.hash.view(np.int64), _word_class(w)]) for w in word_slices(batch["text"])]
        words, classes = np.concatenate(found, axis=1)
        distinct, first, n = np.unique(words, return_index=True, return_counts=True)
        return {"word": distinct, "class": classes[first], "n": n}

    return map_batches(docs.select("text"), count, "word long, class long, n long").groupBy("word", "class").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """Counts of the frequent words, and totals of all."""

    words: np.ndarray  # sorted hashes of the frequent words
    counts: np.ndarray
    symbols: np.ndarray  # a frequent word's symbol: its own, or its class
    class_tokens: np.ndarray  # tokens and distinct words of each class, without words that are symbols
    class_words: np.ndarray
    texts: int
    tokens: int  # with one end for each text
    distinct: int

    def look_up(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Symbols of all words, and their counts, -1 where a word isn't among the frequent ones."""
        h = words.hash.view(np.int64)
        if not len(self.words):
            return 1 + _word_class(words), np.full(len(h), -1)
        at = np.minimum(np.searchsorted(self.words, h), len(self.words) - 1)
        known = self.words[at] == h
        return np.where(known, self.symbols[at], 1 + _word_class(words)), np.where(known, self.counts[at], -1)

    def shares(self) -> np.ndarray:
        """Smoothed share of each symbol in the training tokens."""
        own = self.symbols >= OWN
        n = np.zeros(OWN + own.sum())
        n[self.symbols[own]] = self.counts[own]
        n[0], n[1:OWN] = self.texts, self.class_tokens
        return (n + 0.5) / (n + 0.5).sum()


def vocabulary(counts: DataFrame, texts: int) -> Vocabulary:
    """What every task needs of `counts`; it grows with the cube root of the corpus at most."""
    classes = np.zeros((2, CLASSES), np.int64)
    for c, n, distinct in counts.groupBy("class").agg(F.sum("n"), F.count("*")).collect():
        classes[:, c] = n, distinct
    total, distinct = (int(n) for n in classes.sum(axis=1))
    n_own = max(LEAST_OWN, round(OWN_WORDS * (total + texts) ** (1 / 3)))
    # words by sixteenths of a doubling of their count: as many of the highest steps as there is room for
    step = F.floor(F.log2("n") * 16)
    steps = counts.groupBy(step.alias("step")).count().toPandas().sort_values("step", ascending=False)
    whole = steps["step"][steps["count"].cumsum() <= max(FREQUENT, 2 * n_own)]
    top = counts.filter(step >= (int(whole.min()) if len(whole) else 1 << 20)).toPandas()
    top = top.sort_values(["n", "word"], ascending=[False, True], ignore_index=True)
    top["symbol"] = np.where(np.arange(len(top)) < n_own, OWN + np.arange(len(top)), 1 + top["class"])
    own = top[:n_own]
    np.subtract.at(classes[0], own["class"], own["n"])
    np.subtract.at(classes[1], own["class"], 1)
    top = top.sort_values("word")
    return Vocabulary(top["word"].to_numpy(np.int64), top["n"].to_numpy(np.int64), top["symbol"].to_numpy(np.int64),
                      *classes, texts, total + texts, distinct + (texts > 0))


def _sequence(symbols: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols of the texts with their ends, and the two symbols before each; before a text come ends."""
    place = np.arange(len(symbols)) + words.doc
    ends = words.word_bounds[1:] + np.arange(words.n_docs)
    out = np.empty(len(symbols) + words.n_docs, np.int64)
    out[place], out[ends] = symbols, 0
    one, two = np.concatenate([[0], out[:-1]]), np.concatenate([[0, 0], out[:-2]])[:len(out)]
    two[np.concatenate([[0], ends[:-1] + 1])] = 0
    return out, one, two


def _log_share(guess: np.ndarray, vectors: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Natural logarithm of the share that vector `at` has among all `vectors`, for each guess."""
    out = np.empty(len(at))
    for i in range(0, len(at), 4096):
        own = at[i:i + 4096]
        scores = vectors @ guess[i:i + 4096].T
        scores -= scores.max(axis=0)
        out[i:i + 4096] = scores[own, np.arange(len(own))]
        out[i:i + 4096] -= np.log(np.exp(scores, out=scores).sum(axis=0))
    return out


def _summed(parts: np.ndarray, rows: np.ndarray, n_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct `rows`, and the sum of the parts of each."""
    seen = np.zeros(n_rows, bool)
    seen[rows] = True
    distinct, place = np.flatnonzero(seen), (np.cumsum(seen) - 1)[rows]
    sums = np.empty((len(distinct), parts.shape[1]), np.float32)
    for i, column in enumerate(np.ascontiguousarray(parts.T)):
        sums[:, i] = np.bincount(place, column, len(distinct))
    return distinct, sums


def _pushed(scores: np.ndarray, log_noise: np.ndarray) -> np.ndarray:
    """How likely the model takes a row for noise."""
    return 1 / (1 + np.exp(np.minimum(scores - log_noise, 30)))


def _group_size(symbols: int) -> int:
    """A group has about four times as many members as there are groups."""
    return 2 * int(np.ceil(np.sqrt(symbols)))


class LogBilinear:
    """Parameters in one flat array: vectors of symbols and groups, each with its bias last, and a matrix for each context place."""

    def __init__(self, flat: np.ndarray, shares: np.ndarray):
        self.flat, self.members = flat, _group_size(len(shares))
        starts = np.arange(0, len(shares), self.members)
        n, groups, width = len(shares), len(starts), SIZE + 1
        self.vectors = flat[:n * width].reshape(n, width)
        self.groups = flat[n * width:(n + groups) * width].reshape(groups, width)
        self.maps = flat[(n + groups) * width:].reshape(2, SIZE, SIZE)
        self.group_shares = np.add.reduceat(shares, starts)
        self.own_shares = shares / self.group_shares[np.arange(n) // self.members]  # within the group

    @classmethod
    def start(cls, shares: np.ndarray) -> "LogBilinear":
        """At first the context says nothing, and symbols have their shares."""
        rng, n = np.random.default_rng(3), len(shares)
        groups = -(-n // _group_size(n))
        model = cls(np.zeros((n + groups) * (SIZE + 1) + 2 * SIZE * SIZE), shares)
        model.vectors[:], model.groups[:] = rng.normal(0, 0.3, model.vectors.shape), rng.normal(0, 0.3, model.groups.shape)
        model.maps[:] = rng.normal(0, 0.02, model.maps.shape)
        model.vectors[:, SIZE], model.groups[:, SIZE] = np.log(model.own_shares), np.log(model.group_shares)
        return model

    def train(self, target: np.ndarray, one: np.ndarray, two: np.ndarray, past: "LogBilinear", rng: np.random.Generator,
              rate: float = 0.08) -> None:
        """One pass in small batches. Each batch shares its noise; `past` holds the squared slopes so far."""
        log_group = np.log(self.group_shares * NOISE).astype(np.float32)
        log_own = np.log(self.own_shares * MEMBER_NOISE).astype(np.float32)
        up_to, ups = np.cumsum(self.group_shares), np.cumsum(self.own_shares)
        n_groups, width = len(self.groups), SIZE + 1
        first = np.arange(n_groups) * self.members
        for i in range(0, len(target), BATCH):
            w = target[i:i + BATCH]
            order = np.argsort(w.astype(np.int32) // self.members, kind="stable")
            w, a, b = w[order], one[i:i + BATCH][order], two[i:i + BATCH][order]
            g = w // self.members
            va, vb = self.vectors[a, :SIZE], self.vectors[b, :SIZE]
            guess = np.ones((len(w), width), np.float32)
            guess[:, :SIZE] = va @ self.maps[0] + vb @ self.maps[1]
            # which group comes next
            noise = np.minimum(np.searchsorted(up_to, rng.random(NOISE)), n_groups - 1)
            vg, vn = self.groups[g], self.groups[noise]
            real = _pushed(np.einsum("ij,ij->i", guess, vg), log_group[g])
            false = _pushed(guess @ vn.T, log_group[noise]) - 1
            pull = real[:, None] * vg + false @ vn
            starts = np.flatnonzero(np.concatenate([[True], g[1:] != g[:-1]]))
            present = g[starts]
            seen, sums = _summed(np.concatenate([real[:, None] * guess, false.T @ guess]), np.concatenate([g, noise]), n_groups)
            # which of its members: each group's shares add up to 1 in `ups`
            drawn = np.searchsorted(ups, present[:, None] + rng.random((len(present), MEMBER_NOISE)))
            drawn = np.clip(drawn, first[present][:, None], np.minimum(first[present] + self.members, len(self.vectors))[:, None] - 1)
            vw = self.vectors[w]
            real = _pushed(np.einsum("ij,ij->i", guess, vw), log_own[w])
            pull += real[:, None] * vw
            away = np.empty((*drawn.shape, width), np.float32)
            for j, part in enumerate(map(slice, starts, [*starts[1:], len(g)])):
                vd = self.vectors[drawn[j]]
                false = _pushed(guess[part] @ vd.T, log_own[drawn[j]]) - 1
                pull[part] += false @ vd
                away[j] = false.T @ guess[part]
            pull = pull[:, :SIZE]
            parts = np.zeros((3 * len(w) + drawn.size, width), np.float32)
            parts[:len(w)], parts[3 * len(w):] = real[:, None] * guess, away.reshape(-1, width)
            parts[len(w):2 * len(w), :SIZE], parts[2 * len(w):3 * len(w), :SIZE] = pull @ self.maps[0].T, pull @ self.maps[1].T
            touched, slopes = _summed(parts, np.concatenate([w, a, b, drawn.ravel()]), len(self.vectors))
            scale = np.float32(len(w) ** -0.5)
            for values, squares, at, slope in (
                    (self.vectors, past.vectors, touched, slopes),
                    (self.groups, past.groups, seen, sums),
                    (self.maps, past.maps, slice(None), np.stack([va.T @ pull, vb.T @ pull]))):
                slope = slope * scale
                squares[at] += slope * slope
                values[at] += rate * slope / np.sqrt(squares[at])

    def log_probabilities(self, target: np.ndarray, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """Natural logarithm of each target's probability after its context; over all symbols they add up to 1."""
        first, second = (self.vectors[:, :SIZE] @ m for m in self.maps)
        out = np.empty(len(target))
        for i in range(0, len(target), 1 << 16):
            w = target[i:i + (1 << 16)]
            order = np.argsort((w // self.members).astype(np.int32), kind="stable")
            w = w[order]
            guess = np.ones((len(w), SIZE + 1), self.flat.dtype)
            guess[:, :SIZE] = first[one[i:i + (1 << 16)][order]] + second[two[i:i + (1 << 16)][order]]
            g = w // self.members
            log_p = _log_share(guess, self.groups, g)
            bounds = np.searchsorted(g, np.arange(len(self.groups) + 1))
            for group in np.flatnonzero(np.diff(bounds)):
                part, start = slice(bounds[group], bounds[group + 1]), group * self.members
                log_p[part] += _log_share(guess[part], self.vectors[start:start + self.members], w[part] - start)
            out[i + order] = log_p
        return out


def fit_language_model(docs: DataFrame, words: Vocabulary, rounds: int = ROUNDS) -> LogBilinear:
    """Train on all of `docs` (text). In each round every task starts from the last average."""
    shares = words.shares()
    model = LogBilinear.start(shares)

    def trained(flat: np.ndarray):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, past, seen = (LogBilinear(flat.astype(np.float32), shares), LogBilinear(np.full(len(flat), 1e-2, np.float32), shares), 0)
            rng = np.random.default_rng(9)
            for batch in batches:
                for part in word_slices(batch["text"]):
                    sequence = _sequence(words.look_up(part)[0], part)
                    order = rng.permutation(len(sequence[0]))
                    own.train(*(s[order] for s in sequence), past, rng)
                    seen += len(order)
            if seen:
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat), dtype=np.int32)), pa.array(own.flat.astype(float) * seen),
                                                  pa.array(np.full(len(flat), seen))], names=["at", "value", "seen"])
        return run

    texts = docs.select("text").coalesce(TASKS_PER_CORE * docs.sparkSession.sparkContext.defaultParallelism)
    for _ in range(rounds):
        rows = (texts.mapInArrow(trained(model.flat), "at int, value double, seen long")
                .groupBy("at").agg((F.sum("value") / F.sum("seen")).alias("value")).toPandas())
        if len(rows):
            model = LogBilinear(rows.sort_values("at")["value"].to_numpy(float).copy(), shares)
    return model


def score_texts(docs: DataFrame, counts: DataFrame, words: Vocabulary, model: LogBilinear) -> DataFrame:
    """`docs` (doc_id, held_out, text) with n_tokens, n_known, base_score and score for each row.

    `score` is the model's log10 probability of the text and its end, `base_score` that of
    smoothed word counts alone.
    """
    model = LogBilinear(model.flat.astype(np.float32), words.shares())
    by_class = np.log10(words.class_tokens + SMOOTH * (words.class_words + 1))
    by_all = np.log10(words.tokens + SMOOTH * (words.distinct + 1))
    end = np.log10(words.texts + SMOOTH)

    def score(batch: pa.RecordBatch) -> dict:
        out, rare, bounds = [], [], [np.zeros(1, np.int64)]
        for part in word_slices(batch["text"]):
            symbols, n = words.look_up(part)
            sequence, one, two = _sequence(symbols, part)
            log_p = model.log_probabilities(sequence, one, two)
            starts = part.word_bounds[:-1] + np.arange(part.n_docs)
            total = np.add.reduceat(log_p, starts) / np.log(10)
            known = n >= 0
            log_n = np.where(known, np.log10(np.maximum(n, 0) + SMOOTH), 0)
            in_class = symbols < OWN
            share = np.where(in_class, log_n - by_class[np.where(in_class, symbols - 1, 0)], 0)
            tokens = part.counts + 1
            base = np.bincount(part.doc, log_n, part.n_docs) + end - tokens * by_all
            out.append(np.stack([tokens, np.bincount(part.doc, known, part.n_docs) + (words.texts > 0), base,
                                 total + np.bincount(part.doc, share, part.n_docs)]))
            rare.append(part.hash.view(np.int64)[~known])
            bounds.append(bounds[-1][-1] + np.cumsum(np.bincount(part.doc, ~known, part.n_docs).astype(np.int64)))
        tokens, found, base, total = np.concatenate(out, axis=1)
        return {"row": batch["row"], "doc_id": batch["doc_id"], "held_out": batch["held_out"], "n_tokens": tokens.astype(np.int64),
                "n_known": found.astype(np.int64), "base_score": base, "score": total, "rare": lists(np.concatenate(rare), np.concatenate(bounds))}

    # the counts of words beyond the frequent ones come by a join, and go back to their texts
    scored = checkpointed(map_batches(
        docs.select("doc_id", "held_out", "text", F.monotonically_increasing_id().alias("row")), score,
        "row long, doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double, rare array<long>"))
    joined = scored.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word", "left")
    rest = joined.groupBy("row").agg(F.count("n").alias("more"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + F.lit(SMOOTH))).alias("log_n"))
    log_n = F.coalesce("log_n", F.lit(0.0))
    return scored.join(rest, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(words.tokens).cast("long").alias("train_tokens"), (F.col("base_score") + log_n).alias("base_score"),
        (F.col("score") + log_n).alias("score"))


def language_model_scores(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score every row of `docs` (doc_id, text) with a model of those that are not held out.

    Words are runs without ASCII white space, A-Z in lower case. A null text is an empty one:
    its end alone is scored. Repeated rows count each time. Without training rows every
    symbol is equally likely.
    """
    docs = docs.select("doc_id", "text").withColumn("held_out", held_out)
    training = docs.filter(~F.col("held_out"))
    counts = checkpointed(count_words(training))
    words = vocabulary(counts, training.count())
    return score_texts(docs, counts, words, fit_language_model(training, words))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents; a tenth of them, by id, is held out of training."""
    return language_model_scores(read(spark, folder, "documents"), key_remainder("doc_id", 10) == 0)
