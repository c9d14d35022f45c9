"""Document quality by histogram gradient-boosted trees over text statistics.

Every document is described by statistics of its whole text: length, word lengths, character
classes, repetition of words, word pairs and lines. Trees are grown on binned statistics of a
bounded sample of labelled documents, then flattened into arrays, so that a batch of documents
walks down all trees together in numpy.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.llm.common import key_remainder, map_batches, read
from tabml.llm.words import mix, word_slices

#: Labelled documents used for a fit, at most; those whose hashed ids are least.
SAMPLE_ROWS = 20_000
KEEP_FROM = 0.7

_CLASSES = {
    "upper": range(65, 91), "lower": range(97, 123), "digit": range(48, 58), "beyond_ascii": range(128, 256),
    "line": [10], "sentence": b".,;:'\"()-", "shout": b"!?", "symbol": b"#$%&*+/<=>@[\\]^_`{|}~", "control": [*range(9), *range(14, 32), 127],
}
_MEMBERS = np.array([[b in set(c) for c in _CLASSES.values()] for b in range(256)], float)
STATISTICS = [*_CLASSES, "log_words", "word_length", "word_length_spread", "longest_word", "distinct_words", "top_word",
              "repeated_word", "distinct_pairs", "closed_lines", "distinct_lines"]


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of STATISTICS for each text; null and empty texts give zeros."""
    out = []
    for words in word_slices(texts):
        n = words.n_docs
        sizes = np.diff(words.bounds)
        doc_of_byte = np.repeat(np.arange(n), sizes)
        found = np.bincount(doc_of_byte * 256 + words.data, minlength=n * 256).reshape(n, 256)
        counts = words.counts
        length = (words.end - words.start).astype(float)
        per_word = np.maximum(counts, 1)
        mean = np.bincount(words.doc, length, n) / per_word
        spread = np.sqrt(np.maximum(np.bincount(words.doc, length**2, n) / per_word - mean**2, 0))
        rows = np.zeros((n, 7))
        breaks = np.flatnonzero(words.data == 10)
        line_bounds = np.searchsorted(breaks, words.bounds)
        for i in np.flatnonzero(counts):
            a, b = words.word_bounds[i], words.word_bounds[i + 1]
            h, m = words.hash[a:b], b - a
            ordered = np.sort(h)
            new = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
            pairs = np.sort(h[1:] * np.uint64(3) + h[:-1])
            text = words.data[words.bounds[i]:words.bounds[i + 1]]
            cuts = breaks[line_bounds[i]:line_bounds[i + 1]] - words.bounds[i]
            cuts = cuts[(cuts > 0) & (cuts < len(text) - 1)]
            line_of = np.searchsorted(words.bounds[i] + cuts, words.start[a:b])
            lines = np.unique(line_of, return_index=True)[1]
            keys = mix(np.add.reduceat(h * (np.arange(m) - np.repeat(lines, np.diff([*lines, m])) + 1).astype(np.uint64), lines))
            rows[i] = (length[a:b].max(), len(new) / m, np.diff([*new, m]).max() / m, (h[1:] == h[:-1]).mean() if m > 1 else 0,
                       (1 + np.count_nonzero(pairs[1:] != pairs[:-1])) / (m - 1) if m > 1 else 1,
                       np.isin(text[np.append(cuts - 1, len(text) - 1)], (33, 46, 63)).mean(), len(np.unique(keys)) / len(keys))
        share = found @ _MEMBERS / np.maximum(sizes, 1)[:, None]
        out.append(np.column_stack([share, np.log1p(counts), mean, spread, rows]))
    return np.concatenate(out) if out else np.zeros((0, len(STATISTICS)))


@dataclass
class Trees:
    """Complete binary trees of one depth, flattened level by level.

    Node i of a tree has the children 2i + 1 and 2i + 2. A row goes right where its value of
    `feature` is over `threshold`.
    """

    feature: np.ndarray  # trees x (2**depth - 1)
    threshold: np.ndarray
    leaf: np.ndarray  # trees x 2**depth
    base: float

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        total, depth = np.full(len(rows), self.base), self.leaf.shape[1].bit_length() - 1
        which = np.arange(len(rows))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(rows), np.int64)
            for _ in range(depth):
                node = 2 * node + 1 + (rows[which, feature[node]] > threshold[node])
            total += leaf[node - len(feature)]
        return total

    def probability(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.log_odds(rows), -30, 30)))


def fit_trees(rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, bins: int = 64,
              rate: float = 0.15, penalty: float = 2.0) -> Trees:
    """Boost trees on the logistic loss. Splits are sought in histograms of the binned columns.

    One class alone, or no rows, gives trees that answer the (smoothed) share of label 1.
    """
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    base, inner, width = float(np.log(share / (1 - share))), 2**depth - 1, rows.shape[1]
    out = Trees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)), base)
    if len(np.unique(labels)) < 2:
        return out
    cuts = [np.unique(np.quantile(rows[:, j], np.linspace(0, 1, bins + 1)[1:-1])) for j in range(width)]
    binned = np.column_stack([np.searchsorted(c, rows[:, j], "left") for j, c in enumerate(cuts)])
    odds = np.full(len(rows), base)
    flat = binned + np.arange(width) * bins
    for t in range(trees):
        p = 1 / (1 + np.exp(-odds))
        slope, bend = labels - p, p * (1 - p)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, n = 2**level - 1, 2**level
            cells = ((node - first)[:, None] * (width * bins) + flat).ravel()
            g = np.bincount(cells, np.repeat(slope, width), n * width * bins).reshape(n, width, bins).cumsum(axis=2)
            h = np.bincount(cells, np.repeat(bend, width), n * width * bins).reshape(n, width, bins).cumsum(axis=2)
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + penalty) + (all_g - g)**2 / (all_h - h + penalty) - all_g**2 / (all_h + penalty)
            gain[(h < 1) | (all_h - h < 1)] = 0
            best = gain.reshape(n, -1).argmax(axis=1)
            for k in range(n):
                column, cut = divmod(int(best[k]), bins)
                if gain[k, column, cut] > 1e-9 and cut < len(cuts[column]):
                    out.feature[t, first + k], out.threshold[t, first + k] = column, cuts[column][cut]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), out.feature[t, node]] > out.threshold[t, node])
        leaf = node - inner
        out.leaf[t] = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + penalty)
        odds += out.leaf[t, leaf]
    return out


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Trees:
    """Fit on the texts of at most `sample_rows` labelled documents.

    `labels` has doc_id and quality (0 or 1); other values and nulls are ignored, and an id with
    several labels takes the majority, ties counting as 1. The sample depends only on the ids.
    """
    usable = labels.filter("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(
        (F.avg("quality") >= 0.5).cast("int").alias("quality"))
    sample = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    # the sample's size is bounded, so it may be sent to every task
    chosen = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    described = map_batches(chosen, lambda batch: {"doc_id": batch["doc_id"], "quality": batch["quality"],
                                                   "row": list(statistics(batch["text"]))},
                            "doc_id long, quality int, row array<double>")
    rows = described.groupBy("doc_id").agg(F.min(F.struct("row", "quality")).alias("x")).select("doc_id", "x.*").toPandas().sort_values("doc_id")
    values = np.array(rows["row"].tolist(), float).reshape(-1, len(STATISTICS))
    return fit_trees(values, rows["quality"].to_numpy(float))


def score_quality(docs: DataFrame, trees: Trees, columns: list[str]) -> DataFrame:
    """`columns` of every row of `docs`, with `score`, the probability of label 1, from its text alone.

    Null and empty texts are scored as texts of length zero.
    """
    kinds = dict(docs.dtypes)
    schema = ", ".join([f"`{c}` {kinds[c]}" for c in columns] + ["score double"])
    return map_batches(docs.select(*columns, *([] if "text" in columns else ["text"])), lambda batch: {
        **{c: batch[c] for c in columns}, "score": trees.probability(statistics(batch["text"]))}, schema)


def without_poor_documents(docs: DataFrame, labels: DataFrame, keep_from: float = 0.5) -> DataFrame:
    """`docs` without the rows that are likelier of poor quality, learned from all `labels`."""
    scored = score_quality(docs.withColumnRenamed("score", "_score"), fit_quality(docs, labels),
                           ["_score" if c == "score" else c for c in docs.columns])
    kept = scored.filter(F.col("score") >= keep_from).drop("score")
    return kept.withColumnRenamed("_score", "score").select(docs.columns)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from three quarters of the labels; the rest is held out."""
    held_out = key_remainder("doc_id", 4) == 2
    docs = read(spark, folder, "documents").select("doc_id", "text").withColumn("held_out", held_out)
    trees = fit_quality(docs, read(spark, folder, "labels").filter(~held_out))
    scored = score_quality(docs, trees, ["doc_id", "held_out"])
    return scored.withColumn("predicted", (F.col("score") >= KEEP_FROM).cast("int"))
