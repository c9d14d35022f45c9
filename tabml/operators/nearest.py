"""The rows nearest in size among the earlier ones of a group, without joining a group with itself.

Each group is cut along its sizes into blocks. A block is searched in one task, by going through
its days and keeping for each size the latest rows so far. Most rows find all they need well within their
block. For the few that might find nearer ones beyond its ends, each block names the rows that could
matter to anyone outside: near the end, and early enough not to be hidden behind nearer ones of the same
or an earlier day. These are few, as at most some rows per day qualify, and settle the rest.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabml.session import shared_folder

BLOCK_ROWS = 10_000

_FOUND = "array<struct<gap: double, day: string, id: long, price: double>>"
_FOUND_TYPE = pa.list_(pa.struct([("gap", pa.float64()), ("day", pa.string()), ("id", pa.int64()), ("price", pa.float64())]))


def shortlist(rows: list[dict], k: int) -> tuple[list[dict], bool]:
    """The shortest start of `rows` that has k rows whichever id is left out, and whether there is one."""
    seen, out = Counter(), []
    for row in rows:
        if seen[row["id"]] < k:
            seen[row["id"]] += 1
            out.append(row)
            if len(out) - max(seen.values()) >= k:
                return out, True
    return out, False


def latest_first(rows: list[dict]) -> list[dict]:
    return sorted(sorted(rows, key=lambda r: r["id"]), key=lambda r: r["day"], reverse=True)


def search_by_day(asking: list[dict], offered: list[dict], k: int) -> Iterator[tuple[dict, list[dict], bool]]:
    """For each of `asking` its shortlist among the rows `offered` on earlier days, nearest first."""
    sizes: list[int] = []
    latest: dict[int, list[dict]] = {}
    events = sorted([(p["day"], 0, i) for i, p in enumerate(asking)] + [(p["day"], 1, i) for i, p in enumerate(offered)])
    for _, offers, i in events:
        if offers:
            size, day = offered[i]["size"], offered[i]["day"]
            if size not in latest:
                insort(sizes, size)
            rows = [{"day": day, **r} for r in offered[i]["rows"]] + latest.get(size, [])
            latest[size] = shortlist(latest_first(rows), k)[0]
            continue
        size = asking[i]["size"]
        above = bisect_left(sizes, size)
        below, found, enough = above - 1, [], False
        while not enough and (below >= 0 or above < len(sizes)):
            gaps = (size - sizes[below] if below >= 0 else None, sizes[above] - size if above < len(sizes) else None)
            gap, alike = min(g for g in gaps if g is not None), []
            if gaps[0] == gap:
                alike += latest[sizes[below]]
                below -= 1
            if gaps[1] == gap:
                alike += latest[sizes[above]]
                above += 1
            found, enough = shortlist(found + [{**r, "gap": float(gap)} for r in latest_first(alike)], k)
        yield asking[i], found, enough


def seen_from_outside(profiles: list[dict], k: int, upper: bool) -> set[int]:
    """Places of the profiles that may be among the k nearest of a later row beyond the block's upper or lower end."""
    order = sorted(range(len(profiles)), key=lambda i: profiles[i]["day"], reverse=True)
    order.sort(key=lambda i: profiles[i]["size"], reverse=upper)
    seen, early, enough = set(), [], False
    for i in order:
        day = profiles[i]["day"]
        if not enough or day < early[-1]["day"]:
            seen.add(i)
            early, enough = shortlist(sorted(early + [{"day": day, **r} for r in profiles[i]["rows"]], key=lambda r: r["day"]), k)
    return seen


def _search_blocks(k: int):
    names = ["group", "size", "day", "rows", "found", "unsettled", "offered"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = None

        def profiles() -> Iterator[dict]:
            nonlocal types
            for batch in batches:
                types = pa.schema([*batch.schema, ("found", _FOUND_TYPE), ("unsettled", pa.bool_()), ("offered", pa.bool_())])
                yield from batch.to_pylist()

        first, waiting = True, []

        def searched(block: list[dict], first: bool, last: bool) -> pa.RecordBatch:
            """A group may go on in the partitions before and after only from a partition's ends."""
            low, high = block[0]["size"], block[-1]["size"]
            offered = (seen_from_outside(block, k, False) if first else set()) | (seen_from_outside(block, k, True) if last else set())
            for i, p in enumerate(block):
                p["offered"] = i in offered
            for p, found, enough in search_by_day(block, block, k):
                reach = found[-1]["gap"] if enough else float("inf")
                p["found"], p["unsettled"] = found, (first and reach >= p["size"] - low) or (last and reach >= high - p["size"])
            return pa.RecordBatch.from_pylist([{n: p[n] for n in names} for p in block], types)

        for _, block in groupby(profiles(), key=lambda p: p["group"]):
            if waiting:
                yield searched(waiting, first, False)
                first = False
            waiting = list(block)
        if waiting:
            yield searched(waiting, first, True)
    return run


def _settle(k: int):
    def run(group: pa.Table) -> pa.Table:
        rows = group.to_pylist()
        out = []
        for p, found, _ in search_by_day([p for p in rows if p["unsettled"]], [p for p in rows if p["offered"]], k):
            both = {(r["day"], r["id"]): r for r in found + p["found"]}.values()
            nearest = sorted(latest_first(list(both)), key=lambda r: r["gap"])
            out.append({"group": p["group"], "size": p["size"], "day": p["day"], "found": shortlist(nearest, k)[0]})
        return pa.Table.from_pylist(out, pa.schema([*(group.schema.field(n) for n in ("group", "size", "day")), ("found", _FOUND_TYPE)]))
    return run


def nearest_earlier(rows: DataFrame, k: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(id, day, rank, other_id, other_day, other_price): for each row up to k earlier ones of its group.

    `rows` has group, size, day (text that sorts as time does), id and price, one row per id and day, without
    nulls. Only rows of other ids count. Nearest in size come first, ties by later day, then by smaller id.
    Rows alike in group, size and day are searched for once. What blocks leave open is settled in one task per
    group; it grows with the number of sizes and days, not with that of rows.
    """
    spark = rows.sparkSession
    shared_folder(spark)
    same = Window.partitionBy("group", "size", "day").orderBy("id")
    profiles = (rows.withColumn("place", F.row_number().over(same)).filter(F.col("place") <= k + 1)
                .groupBy("group", "size", "day").agg(F.sort_array(F.collect_list(F.struct("id", "price"))).alias("rows")))
    order, kinds = ["group", "size", "day"], dict(rows.dtypes)
    key = ", ".join(f"{c} {kinds[c]}" for c in order)
    parts = max(1, -(-rows.count() // block_rows))
    searched = (profiles.repartitionByRange(parts, *order).sortWithinPartitions(*order)
                .mapInArrow(_search_blocks(k), f"{key}, rows array<struct<id: long, price: double>>, found {_FOUND}, unsettled boolean, offered boolean")
                .checkpoint())
    settled = searched.filter("unsettled or offered").groupBy("group").applyInArrow(_settle(k), f"{key}, found {_FOUND}")
    found = searched.filter("not unsettled").select(*order, "found").unionByName(settled)
    others = F.slice(F.filter("found", lambda r: r["id"] != F.col("id")), 1, k)
    return (rows.select(*order, "id").join(found, order).select("id", "day", F.posexplode(others).alias("place", "other"))
            .select("id", "day", (F.col("place") + 1).alias("rank"), F.col("other.id").alias("other_id"),
                    F.col("other.day").alias("other_day"), F.col("other.price").alias("other_price")))
