"""The nearest places on the globe for every row, without joining the table with itself.

Rows are sorted along a curve that keeps neighbours together and cut into blocks of equal size. Each block is
searched in one task. Where the distance found reaches into the bounds of another block, that block is asked too.
Within a block, pages of neighbouring points are compared by centre and radius, so that only pages that can hold
one of the nearest points are measured. All steps are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabml.session import shared_folder

EARTH_METRES = 6_371_000
BLOCK_ROWS = 20_000
#: Blocks grow beyond BLOCK_ROWS rather than become more than this, so that every task can hold the bounds of all.
MOST_BLOCKS = 4096
PAGE = 64
#: Distances are ranked in whole metres, so a point this much (of the radius) farther may still come first.
_ROUNDING = 1.5 / EARTH_METRES


def curve_place(lat: str, long: str, bits: int = 24) -> Column:
    """Place on a curve through cells of the map: the bits of both coordinates in turn."""
    cells = [F.least(F.floor((F.col(c) + half) / (2 * half) * 2**bits), F.lit(2**bits - 1)) for c, half in ((lat, 90), (long, 180))]
    return reduce(Column.bitwiseOR, [F.shiftleft(F.shiftright(cell, bit).bitwiseAND(F.lit(1).cast("long")), 2 * bit + axis)
                                     for axis, cell in enumerate(cells) for bit in range(bits)])


def _points(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Coordinates on a sphere of radius 1."""
    lat, long = (np.radians(np.asarray(batch[c], dtype=float)) for c in ("lat", "long"))
    return np.stack([np.cos(lat) * np.cos(long), np.cos(lat) * np.sin(long), np.sin(lat)], axis=1)


def _chord(metres: np.ndarray) -> np.ndarray:
    return 2 * np.sin(np.minimum(metres / EARTH_METRES, np.pi) / 2)


def _metres(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whole metres along the sphere between each row of `a` and that of `b`."""
    exact = 2 * EARTH_METRES * np.arctan2(np.linalg.norm(a - b, axis=1), np.linalg.norm(a + b, axis=1))
    return np.floor(np.round(exact, 6) + 0.5).astype(np.int64)


def _pages(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First row, centre and radius of each page."""
    starts = np.arange(0, len(points), PAGE)
    sizes = np.diff(np.append(starts, len(points)))
    centres = np.add.reduceat(points, starts) / sizes[:, None]
    gaps = np.linalg.norm(points - np.repeat(centres, sizes, axis=0), axis=1)
    return starts, centres, np.maximum.reduceat(gaps, starts)


def nearest_points(asking: np.ndarray, offered: np.ndarray, ids: np.ndarray, k: int,
                   reach: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Page by page (row of `asking`, row of `offered`, metres): the k nearest of each, ties by smaller id.

    With `reach` (metres), what lies farther from a row than that may be left out.
    """
    if not len(asking) or not len(offered):
        return
    starts, centres, radii = _pages(offered)
    sizes = np.diff(np.append(starts, len(offered)))
    for first, centre, radius in zip(*_pages(asking)):
        own = asking[first:first + PAGE]
        gaps = np.linalg.norm(centres - centre, axis=1)
        farthest = gaps + radii + radius
        order = np.argsort(farthest)
        enough = np.searchsorted(np.cumsum(sizes[order]), k)
        limit = farthest[order[enough]] if enough < len(order) else np.inf
        if reach is not None:
            limit = min(limit, _chord(reach[first:first + PAGE].max()))
        pages = np.flatnonzero(gaps - radii - radius <= limit + _ROUNDING)
        if not len(pages):
            continue
        rows = np.concatenate([np.arange(starts[p], starts[p] + sizes[p]) for p in pages])
        near = offered[rows]
        apart = sum((own[:, None, i] - near[None, :, i]) ** 2 for i in range(3))
        bound = np.sqrt(np.partition(apart, k - 1, axis=1)[:, k - 1:k]) if len(rows) > k else np.full((len(own), 1), np.inf)
        who, which = np.nonzero(apart <= (bound + _ROUNDING) ** 2)
        far = _metres(own[who], near[which])
        order = np.lexsort([ids[rows[which]], far, who])
        who, which, far = who[order], which[order], far[order]
        keep = np.arange(len(who)) - np.searchsorted(who, who) < k
        yield first + who[keep], rows[which[keep]], far[keep]


def _found(asking: pa.Table, offered: pa.Table, k: int, reach: np.ndarray | None = None) -> pa.Table:
    """`asking` (lat, long and others) with a list `found` of (metres, id, value) taken from `offered`."""
    parts = list(nearest_points(_points(asking), _points(offered), np.asarray(offered["id"]), k, reach))
    who, which, metres = (np.concatenate(p) for p in zip(*parts)) if parts else (np.zeros(0, np.int64),) * 3
    taken = offered.select(["id", "value"]).take(pa.array(which)).combine_chunks()
    columns = [pa.array(metres), *(pa.concat_arrays(c.chunks) if c.num_chunks else pa.array([], c.type) for c in taken.columns)]
    bounds = np.searchsorted(who, np.arange(asking.num_rows + 1)).astype(np.int32)
    found = pa.ListArray.from_arrays(pa.array(bounds), pa.StructArray.from_arrays(columns, ["metres", "id", "value"]))
    return asking.append_column("found", found)


def _search_block(k: int):
    """A partition is one block: each of its places is searched for once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        offered = pa.Table.from_batches(held)
        lat, long = (np.asarray(offered[c]) for c in ("lat", "long"))
        new = np.flatnonzero(np.concatenate([[True], (lat[1:] != lat[:-1]) | (long[1:] != long[:-1])]))
        asking = offered.select(["block", "curve", "lat", "long"]).take(pa.array(new))
        yield from _found(asking, offered, k).to_batches(max_chunksize=10_000)
    return run


def _other_blocks(blocks: np.ndarray, low: np.ndarray, high: np.ndarray):
    """Which further blocks a place must ask: those whose bounds lie within its reach."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points, reach, own = _points(batch), np.asarray(batch["reach"]), np.asarray(batch["block"])
            limit = _chord(reach) + _ROUNDING
            for block, lowest, highest in zip(blocks, low, high):
                gap = np.linalg.norm(np.maximum(np.maximum(lowest - points, points - highest), 0), axis=1)
                ask = np.flatnonzero((gap <= limit) & (own != block))
                if len(ask):
                    rows = batch.select(["curve", "lat", "long", "reach"]).take(pa.array(ask))
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ask), block, np.int32)), *rows.columns],
                                                     names=["block", *rows.schema.names])
    return run


def _ask_block(k: int):
    def run(asking: pa.Table, offered: pa.Table) -> pa.Table:
        asking, offered = asking.sort_by("curve"), offered.sort_by("curve")
        return _found(asking, offered, k, np.asarray(asking["reach"])).select(["lat", "long", "found"])
    return run


def nearest_places(rows: DataFrame, k: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(id, found): for each of `rows` the k nearest others, as a list of (metres, id, value).

    `rows` has id (long, no value twice), lat and long (degrees, within their ranges) and value, of any type.
    Distances run along the sphere, in whole metres; ties come by smaller id. With k others or fewer, all are
    found. Rows at the same place are searched for once, and only the k + 1 with the smallest ids can be found.
    """
    shared_folder(rows.sparkSession)
    # adding 0.0 turns -0.0 into 0.0, so that equal places are equal in every step
    rows = rows.select("id", *((F.col(c).cast("double") + F.lit(0.0)).alias(c) for c in ("lat", "long")), "value")
    here = Window.partitionBy("lat", "long").orderBy("id")
    offered = rows.withColumn("nth", F.row_number().over(here)).filter(F.col("nth") <= k + 1).drop("nth")
    blocks = min(MOST_BLOCKS, max(1, -(-rows.count() // block_rows)))
    points = (offered.withColumn("curve", curve_place("lat", "long")).repartitionByRange(blocks, "curve", "lat", "long")
              .sortWithinPartitions("curve", "lat", "long", "id").withColumn("block", F.spark_partition_id()).checkpoint())
    value = dict(rows.dtypes)["value"]
    found = f"found array<struct<metres: bigint, id: bigint, value: {value}>>"
    first = points.mapInArrow(_search_block(k + 1), f"block int, curve bigint, lat double, long double, {found}").checkpoint()

    lat, long = F.radians("lat"), F.radians("long")
    axes = {"x": F.cos(lat) * F.cos(long), "y": F.cos(lat) * F.sin(long), "z": F.sin(lat)}
    bounds = np.array(points.groupBy("block").agg(*(f(a) for f in (F.min, F.max) for a in axes.values())).collect(), float).reshape(-1, 7)
    reach = F.when(F.size("found") > k, F.element_at("found", -1)["metres"]).otherwise(F.lit(4 * EARTH_METRES))
    asked = first.select("block", "curve", "lat", "long", reach.alias("reach")).mapInArrow(
        _other_blocks(bounds[:, 0].astype(int), bounds[:, 1:4] - 1e-12, bounds[:, 4:] + 1e-12),
        "block int, curve bigint, lat double, long double, reach bigint")
    further = asked.groupBy("block").cogroup(points.groupBy("block")).applyInArrow(_ask_block(k + 1), f"lat double, long double, {found}")
    # an id is in one block only, so no row is found twice
    by_distance = F.array_sort(F.flatten(F.collect_list("found")), lambda a, b: F.when(
        F.struct(a["metres"], a["id"]) < F.struct(b["metres"], b["id"]), -1).otherwise(1))
    nearest = first.select("lat", "long", "found").unionByName(further).groupBy("lat", "long").agg(by_distance.alias("found"))
    return rows.join(nearest, ["lat", "long"]).select(
        "id", F.slice(F.filter("found", lambda r: r["id"] != F.col("id")), 1, k).alias("found"))
