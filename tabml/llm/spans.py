"""Spans found in texts, as columns. Places are code points; ends are exclusive."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabml.llm.common import map_batches

#: kind, start, end, and whether a pattern (rather than the model) found it
Span = tuple[str, int, int, bool]

_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("pattern", pa.bool_())]))
_SCHEMA = "array<struct<kind: string, start: int, end: int, pattern: boolean>>"


def with_spans(docs: DataFrame, find: Callable[[list[str]], list[list[Span]]]) -> DataFrame:
    """`docs` with a column `spans`, in place of any of that name; `find` gets a batch of whole texts, null ones as empty."""
    docs = docs.drop("spans")
    kinds = ", ".join(f"`{name}` {kind}" for name, kind in docs.dtypes)

    def run(batch: pa.RecordBatch) -> dict:
        found = find([text or "" for text in batch["text"].to_pylist()])
        rows = [[dict(zip(("kind", "start", "end", "pattern"), s, strict=True)) for s in spans] for spans in found]
        return {**{c: batch[c] for c in batch.schema.names}, "spans": pa.array(rows, _TYPE)}

    return map_batches(docs, run, f"{kinds}, spans {_SCHEMA}", [*docs.columns, "spans"])


def count_of(kind: str) -> Column:
    """How many spans of `kind` the patterns found."""
    return F.size(F.filter("spans", lambda s: s["pattern"] & (s["kind"] == kind))).cast("long")


def listed(spans: str | Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def of_patterns() -> Column:
    return F.filter("spans", lambda s: s["pattern"])


def apart_from(spans: Iterable[Span], start: int, end: int) -> bool:
    return all(end <= s[1] or s[2] <= start for s in spans)


def redacted(text: str, spans: Iterable[Span], label: str) -> str:
    """`text` with each stretch that spans cover replaced by `label`."""
    out, at = [], 0
    for _, start, end, _ in sorted(spans, key=lambda s: (s[1], s[2])):
        if start >= at:
            out += [text[at:start], label]
        at = max(at, end)
    return "".join([*out, text[at:]])
