"""Packing examples into training sequences under several limits at once.

Each example makes a vector of demands: its tokens, one segment, and its loss-bearing
tokens. A sequence is a bin with a capacity in each of them. Bins are filled one after
another by the dot-product heuristic: of the waiting examples that fit, the one goes in whose
demands, weighted by how scarce each resource is, point most in the direction of what the
bin has left.

Every task packs its own rows as they stream by, with a bounded number waiting, so
packing needs no shuffle, and one source or one kind of text that holds most rows changes
nothing. Each task leaves at most a few sequences short of their capacity.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.llm.common import read
from tabml.llm.tokens import encode, vocabulary_path

SEQUENCE_TOKENS = 2048
SEQUENCE_SEGMENTS = 256
END = 1
#: Examples that wait in a task until a sequence suits them.
WAITING = 4096

PIECES = ("doc_id long, start long, ids binary, loss_tokens long, doc_tokens long, "
          "sequence_id long, offset long, segment int")


def pack_vectors(demands: np.ndarray, capacity: np.ndarray, leave: int = 0) -> list[list[int]]:
    """Fill bins from `demands` (n x resources) until at most `leave` rows remain.

    Every row must fit an empty bin. Rows with equal demands are taken in their order.
    """
    kinds, kind_of, counts = np.unique(demands, axis=0, return_inverse=True, return_counts=True)
    rows = np.split(np.argsort(kind_of.ravel(), kind="stable"), np.cumsum(counts)[:-1])
    taken = np.zeros(len(kinds), np.int64)
    scarce = (demands.sum(axis=0) / capacity) / capacity  # load per bin, in units of each capacity
    value = kinds * (scarce / capacity)
    left, bins = len(demands), []
    while left > leave:
        free, content = capacity.copy(), []
        while True:
            fits = np.flatnonzero((taken < counts) & (kinds <= free).all(axis=1))
            if not len(fits):
                break
            best = fits[np.argmax(value[fits] @ free)]
            content.append(int(rows[best][taken[best]]))
            taken[best] += 1
            free = free - kinds[best]
        bins.append(content)
        left -= len(content)
    return bins


def pack(examples: DataFrame, tokenize: Callable[[dict], tuple[np.ndarray, np.ndarray]], columns: list[str],
         key: str = "doc_id", tokens: int = SEQUENCE_TOKENS, segments: int = SEQUENCE_SEGMENTS,
         loss_tokens: int | None = None) -> DataFrame:
    """Pack every row of `examples`; returns one row for each piece placed (see PIECES).

    `tokenize` gets a row's `columns` as a dict and returns its token ids and, for each, whether
    it bears loss. An example over a limit is cut into pieces that each fill a sequence as far as
    the limits allow, and a rest. `ids` holds little-endian unsigned 32-bit ids; `start` counts
    the example's ids before the piece; `offset` is the piece's place in its sequence. An example
    without ids gives no piece. Rows that repeat are packed each time. The result depends only on
    the rows of each partition and their order, so a task that is run again repeats it.
    """
    loss_tokens = loss_tokens or tokens
    capacity = np.array([tokens, segments, loss_tokens], np.int64)
    names = [part.split()[0] for part in PIECES.split(", ")]

    def pieces(batch: pa.RecordBatch) -> Iterator[tuple]:
        keys = batch[key].to_pylist()
        fields = [batch[c] for c in columns]
        for i, k in enumerate(keys):
            ids, bears = tokenize({c: f[i].as_py() for c, f in zip(columns, fields, strict=True)})
            start, lossy = 0, np.concatenate([[0], np.cumsum(bears)])
            while start < len(ids):
                end = min(start + tokens, int(np.searchsorted(lossy, lossy[start] + loss_tokens, "right")) - 1, len(ids))
                yield k, start, ids[start:end].tobytes(), int(lossy[end] - lossy[start]), len(ids)
                start = end

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, made, waiting = TaskContext.get().partitionId(), 0, []

        def place(leave: int) -> pa.RecordBatch:
            nonlocal made, waiting
            demands = np.array([(len(p[2]) // 4, 1, p[3]) for p in waiting], np.int64)
            out, placed = [], np.zeros(len(waiting), bool)
            for content in pack_vectors(demands, capacity, leave):
                offset = 0
                for segment, i in enumerate(content):
                    out.append((*waiting[i], (task << 33) + made, offset, segment))
                    offset += int(demands[i, 0])
                    placed[i] = True
                made += 1
            waiting = [p for p, gone in zip(waiting, placed, strict=True) if not gone]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(),
                                                            pa.int64(), pa.int64(), pa.int32()))], names=names)

        for batch in batches:
            for piece in pieces(batch):
                waiting.append(piece)
                if len(waiting) >= WAITING:
                    yield place(WAITING // 2)
        if waiting:
            yield place(0)

    return examples.select(key, *columns).mapInArrow(run, PIECES)


def pack_documents(docs: DataFrame, vocabulary: str | None = None, tokens: int = SEQUENCE_TOKENS,
                   segments: int = SEQUENCE_SEGMENTS) -> DataFrame:
    """Pack whole documents, each closed by an end token; every token bears loss.

    Null and empty texts consist of the end token alone. Other columns are ignored.
    """
    path = vocabulary_path(vocabulary)

    def tokenize(row: dict) -> tuple[np.ndarray, np.ndarray]:
        ids = np.append(encode(row["text"] or "", path), np.uint32(END))
        return ids, np.ones(len(ids), bool)

    return pack(docs, tokenize, ["text"], tokens=tokens, segments=segments)


def pack_conversations(turns: DataFrame, vocabulary: str | None = None, tokens: int = SEQUENCE_TOKENS,
                       segments: int = SEQUENCE_SEGMENTS, loss_tokens: int | None = None) -> DataFrame:
    """Pack instruction data: one example per conversation, loss only on what the assistant says.

    `turns` has conv_id, turn, role and text. Each turn is closed by an end token.
    """
    path = vocabulary_path(vocabulary)
    whole = turns.groupBy(F.col("conv_id").alias("doc_id")).agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))

    def tokenize(row: dict) -> tuple[np.ndarray, np.ndarray]:
        parts = [(np.append(encode(t["text"] or "", path), np.uint32(END)), t["role"] == "assistant") for t in row["turns"]]
        return np.concatenate([p for p, _ in parts]), np.concatenate([np.full(len(p), loss) for p, loss in parts])

    return pack(whole, tokenize, ["turns"], tokens=tokens, segments=segments, loss_tokens=loss_tokens)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document goes, with a checksum of its ids in place of the ids."""
    packed = pack_documents(read(spark, folder, "documents"))
    return packed.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "segment", "loss_tokens")
