"""Near-duplicate documents by b-bit MinHash.

A document is its set of distinct shingles (runs of `width` words). Two documents are
linked when the Jaccard similarity of their sets reaches `percent` / 100.

1. One pass over the texts gives each document a 128-bit key of its set, band hashes of its
   minima, and a packed signature that keeps only the two low bits of each minimum.
   Documents with equal sets form a class at once, however many there are.
2. Classes that share a band hash are candidates. Every class is first compared with the
   hub of its bucket, so a bucket of n classes makes n - 1 pairs.
3. The similarity of a candidate pair is estimated by counting the equal low bits, corrected
   for chance collisions. Pairs that come near the threshold are confirmed on the full sets.
4. Confirmed links are joined into components. Classes that are then outside the component of
   their bucket's hub are compared with the others of their buckets by an exact filter.

With 25 bands of 5 minima, a pair at similarity 0.8 shares no band with probability 5e-5, and one
at 0.85 with 4e-7.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.llm.common import checkpointed, lists, map_batches, read
from tabml.llm.components import connected_components
from tabml.llm.words import mix, shingles, word_slices

BANDS, ROWS = 25, 5
MINIMA = 128
SIGNATURE_LONGS = MINIMA * 2 // 64
#: How far an estimate may fall below the threshold: over four standard deviations.
MARGIN = 0.18
#: Counters that order the members of sets by rarity.
COUNTERS = 1 << 16
HUB_ORDERS = 4
#: Bits of a set's parity sketch.
PARITIES = 512


class _Signer:
    """Set keys, band hashes and two-bit signatures of a batch of texts."""

    def __init__(self, width: int):
        self.width = width
        rng = np.random.default_rng(17)
        self.factor = rng.integers(0, 1 << 31, MINIMA, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
        self.flip = rng.integers(0, 1 << 32, MINIMA, dtype=np.uint32)
        self.place = rng.integers(0, 1 << 63, ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def minima(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Least permuted hash of each text, for each permutation. No text may be empty."""
        out = np.empty((len(starts), MINIMA), np.uint32)
        low = (hashes >> np.uint64(32)).astype(np.uint32)
        work = np.empty_like(low)
        for k in range(MINIMA):
            np.bitwise_xor(low, self.flip[k], out=work)
            np.multiply(work, self.factor[k], out=work)
            np.bitwise_xor(work, work >> np.uint32(15), out=work)
            out[:, k] = np.minimum.reduceat(work, starts)
        return out

    def __call__(self, batch: pa.RecordBatch) -> dict:
        sizes, keys, bands, signatures = [], [], [], []
        for words in word_slices(batch["text"]):
            hashes, bounds = shingles(words, self.width)
            counts = np.diff(bounds)
            size = np.zeros(words.n_docs, np.int64)
            key = np.zeros((words.n_docs, 2), np.uint64)
            for i in np.flatnonzero(counts):
                distinct = np.unique(hashes[bounds[i]:bounds[i + 1]])
                size[i] = len(distinct)
                key[i, 0] = distinct.sum()
                key[i, 1] = mix(distinct + np.uint64(1)).sum()
            full = np.flatnonzero(counts)
            band = np.zeros((words.n_docs, BANDS), np.uint64)
            signature = np.zeros((words.n_docs, SIGNATURE_LONGS), np.uint64)
            if len(full):
                minima = self.minima(hashes, bounds[:-1][full])
                used = minima[:, : BANDS * ROWS].astype(np.uint64).reshape(len(full), BANDS, ROWS)
                mixed = (used * self.place).sum(axis=2, dtype=np.uint64)
                band[full] = mix(mixed + np.arange(BANDS, dtype=np.uint64) * self.place[0])
                bits = (minima & np.uint32(3)).astype(np.uint64).reshape(len(full), SIGNATURE_LONGS, 32)
                signature[full] = (bits << np.arange(0, 64, 2, dtype=np.uint64)).sum(axis=2, dtype=np.uint64)
            sizes.append(size), keys.append(key), bands.append(band), signatures.append(signature)
        key = np.concatenate(keys).view(np.int64)
        band, signature = np.concatenate(bands).view(np.int64), np.concatenate(signatures).view(np.int64)
        return {
            "doc_id": batch["doc_id"], "text_key": batch["text_key"], "n_shingles": np.concatenate(sizes), "k1": key[:, 0], "k2": key[:, 1],
            "bands": lists(band.ravel(), np.arange(len(band) + 1) * BANDS),
            "signature": lists(signature.ravel(), np.arange(len(band) + 1) * SIGNATURE_LONGS),
        }


class _SetsOf:
    """The distinct shingle hashes of a batch of texts, with the key of each set."""

    def __init__(self, width: int):
        self.width = width

    def __call__(self, batch: pa.RecordBatch) -> dict:
        found, ends, keys = [], [0], []
        for words in word_slices(batch["text"]):
            hashes, bounds = shingles(words, self.width)
            for i in range(words.n_docs):
                distinct = np.unique(hashes[bounds[i]:bounds[i + 1]])
                found.append(distinct)
                ends.append(ends[-1] + len(distinct))
                keys.append((distinct.sum(dtype=np.uint64), mix(distinct + np.uint64(1)).sum(dtype=np.uint64)))
        key = np.array(keys, np.uint64).reshape(-1, 2).view(np.int64)
        return {"node": batch["node"], "same": (key[:, 0] == batch["k1"].to_numpy()) & (key[:, 1] == batch["k2"].to_numpy()),
                "members": lists(np.concatenate(found).view(np.int64), np.array(ends))}


def estimated_similarity(a: Column, b: Column) -> Column:
    """Similarity by the share of equal two-bit values, less the quarter that agree by chance."""
    differ = sum((F.bit_count(((x := a[i].bitwiseXOR(b[i])).bitwiseOR(F.shiftrightunsigned(x, 1)))
                              .bitwiseAND(F.lit(0x5555555555555555))) for i in range(SIGNATURE_LONGS)), F.lit(0))
    return (F.lit(1.0) - differ / F.lit(MINIMA) - F.lit(0.25)) / F.lit(0.75)


def _keyed(docs: DataFrame) -> DataFrame:
    """`docs` (doc_id, text) with a hash of the text. It tells rows apart whose doc_id is null or repeated."""
    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))


def _is_least() -> Column:
    """Whether a row (doc_id, text_key) is the one that `least` names."""
    return F.col("doc_id").eqNullSafe(F.col("least.doc_id")) & (F.col("text_key") == F.col("least.text_key"))


def _sets(nodes: DataFrame, docs: DataFrame, width: int) -> DataFrame:
    """Full sets (node, members) of some `nodes` (node, least, k1, k2)."""
    texts = docs.join(nodes.select("node", "least", "k1", "k2"), _is_least())
    sets = map_batches(texts.select("node", "k1", "k2", "text"), _SetsOf(width), "node long, same boolean, members array<long>")
    # rows that repeat bring their text each time
    return sets.filter("same").dropDuplicates(["node"]).select("node", "members")


def _promising(pairs: DataFrame, signatures: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose estimated similarity comes near the threshold."""
    return (pairs.join(signatures.toDF("a", "x"), "a").join(signatures.toDF("b", "y"), "b")
            .filter(estimated_similarity(F.col("x"), F.col("y")) >= percent / 100 - MARGIN).select("a", "b"))


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    common = F.size(F.array_intersect("x", "y"))
    return (pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b")
            .filter(common * 100 >= (F.size("x") + F.size("y") - common) * percent).select("a", "b"))


def _parities(members: np.ndarray) -> np.ndarray:
    """Whether an odd number of members falls on each of PARITIES places, packed into longs."""
    places = (members.view(np.uint64) >> np.uint64(32)) % np.uint64(PARITIES)
    return np.packbits((np.bincount(places.astype(np.int64), minlength=PARITIES) & 1).astype(np.uint8)).view(np.int64)


class _Rarest:
    """The first members of each set, rarest first: as many as could hold the first common one."""

    def __init__(self, counts: np.ndarray, percent: int):
        self.counts, self.percent = counts, percent

    def __call__(self, batch: pa.RecordBatch) -> dict:
        bounds, values = np.asarray(batch["members"].offsets, np.int64), np.asarray(batch["members"].values)
        members, places, rows, parities = [], [], [], []
        for i, (a, b) in enumerate(zip(bounds, bounds[1:])):
            own = values[a:b]
            parities.append(_parities(own))
            own = own[np.lexsort((own, self.counts[own & (COUNTERS - 1)]))][:len(own) - -(-len(own) * self.percent // 100) + 1]
            members.append(own), places.append(np.arange(1, len(own) + 1)), rows.append(np.full(len(own), i))
        rows = np.concatenate(rows)
        parities = lists(np.concatenate(parities), np.arange(len(parities) + 1) * (PARITIES // 64))
        return {"parities": parities.take(pa.array(rows)), "member": np.concatenate(members), "place": np.concatenate(places), "size": np.diff(bounds)[rows],
                **{c: batch[c].take(pa.array(rows)) for c in ("node", "part", "apart")}}


def _occurrences(batch: pa.RecordBatch) -> dict:
    bounds = np.asarray(batch["members"].offsets)
    slots, n = np.unique(np.asarray(batch["members"].values)[bounds[0]:bounds[-1]] & (COUNTERS - 1), return_counts=True)
    return {"slot": slots, "n": n}


def _links_between(found: DataFrame, percent: int) -> DataFrame:
    """Links between `found` (node, part, apart, signature, members) of different parts, one of them `apart`.

    With members in one order, rarest first, sets that must have `least` members in common have the
    first of these within the first size - least + 1 of each. Only pairs that meet there are
    compared. Any common order gives every link; the counts, kept in a table of fixed
    size, only make the order a good one. Variants of one text differ in their rarest members, so
    a large group of them makes few pairs. Each member that only one of two sets has changes one
    parity, so sets differ in at least as many members as in parities. That rules out most
    pairs that fall just short.
    """
    counts = np.zeros(COUNTERS, np.int64)
    seen = map_batches(found.select("members"), _occurrences, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    counts[seen["slot"]] = seen["n"]
    first = map_batches(found, _Rarest(counts, percent),
                        "member long, place long, size long, node long, part long, apart boolean, parities array<long>")
    left = first.filter("apart").select("member", *(F.col(c).alias(f"{c}_a") for c in ("node", "part", "place", "size", "parities")))
    right = first.select("member", *(F.col(c).alias(f"{c}_b") for c in ("node", "part", "place", "size", "apart", "parities")))
    least = F.ceil((F.col("size_a") + F.col("size_b")) * percent / (100 + percent) - 1e-9)
    unlike = sum((F.bit_count(F.col("parities_a")[i].bitwiseXOR(F.col("parities_b")[i])) for i in range(PARITIES // 64)), F.lit(0))
    pairs = left.join(right, "member").filter(
        (F.col("part_a") != F.col("part_b")) & (~F.col("apart_b") | (F.col("node_a") < F.col("node_b")))
        & (F.col("place_a") <= F.col("size_a") - least + 1) & (F.col("place_b") <= F.col("size_b") - least + 1)
        & (unlike <= F.col("size_a") + F.col("size_b") - 2 * least))
    pairs = pairs.select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct()
    return _similar(_promising(pairs, found.select("node", "signature"), percent), found.select("node", "members"), percent)


def _components(docs: DataFrame, percent: int, width: int) -> DataFrame:
    """Each row's doc_id, text_key and n_shingles, with `least`, the row that stands for its component.

    That is the row with the least doc_id; null ones come last.
    """
    docs = _keyed(docs)
    signed = checkpointed(map_batches(
        docs, _Signer(width),
        "doc_id long, text_key long, n_shingles long, k1 long, k2 long, bands array<long>, signature array<long>"))
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    nodes = checkpointed(
        signed.filter("n_shingles > 0").groupBy("k1", "k2")
        .agg(F.min(row).alias("least"), F.first("bands").alias("bands"), F.first("signature").alias("signature"))
        .withColumn("node", F.monotonically_increasing_id()))
    members = nodes.select(F.explode("bands").alias("band"), "node")
    # the least by one of a few orders, so that buckets of one large group have different hubs
    order = F.struct(F.xxhash64("node", F.pmod("band", F.lit(HUB_ORDERS))), "node")
    shared = (members.groupBy("band").agg(F.min(order).alias("least"), F.count("*").alias("n")).filter("n > 1")
              .select("band", F.col("least.node").alias("hub")))
    members = checkpointed(members.join(shared, "band"))

    signature = nodes.select("node", "signature")
    spokes = members.filter("node <> hub").select(F.greatest("node", "hub").alias("a"), F.least("node", "hub").alias("b")).distinct()
    # the texts are shuffled once, for all classes that share a bucket
    sets = checkpointed(_sets(nodes.join(members.select("node").distinct(), "node"), docs, width))
    parts = checkpointed(connected_components(_similar(_promising(spokes, signature, percent), sets, percent)))

    # a bucket that is not one component by now is compared further, apart from its hub's component
    part = members.join(parts, "node", "left").withColumn("part", F.coalesce("component", "node"))
    hubs = parts.select(F.col("node").alias("hub"), F.col("component").alias("hub_part"))
    part = checkpointed(part.join(hubs, "hub", "left").select(
        "band", "node", "part", (F.col("part") != F.coalesce("hub_part", "hub")).alias("apart")))
    open_ = part.join(part.filter("apart").select("band").distinct(), "band", "left_semi")
    open_ = open_.groupBy("node", "part").agg(F.max("apart").alias("apart"))
    found = checkpointed(open_.join(signature, "node").join(sets, "node"))
    more = _links_between(found, percent)
    parts = connected_components(parts.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more))

    labelled = nodes.select("node", "k1", "k2", F.col("least").alias("own")).join(parts, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    names = labelled.groupBy("component").agg(F.min("own").alias("least"))
    named = labelled.join(names, "component").select("k1", "k2", "least")
    linked = signed.filter("n_shingles > 0").select("doc_id", "text_key", "n_shingles", "k1", "k2").join(named, ["k1", "k2"])
    alone = signed.filter("n_shingles = 0").withColumn("least", row)
    columns = ["doc_id", "text_key", "n_shingles", "least"]
    return linked.select(columns).unionByName(alone.select(columns))


def near_duplicates(docs: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """Returns (doc_id, n_shingles, component_id, kept) for each row of `docs` (doc_id, text, ...).

    component_id is the least doc_id that links lead to; kept marks the document that carries
    it. Words are compared without regard to the case of A-Z. A text of fewer words than
    `width` is one shingle. Null, empty and blank texts have an empty set and link to nothing.
    Equal rows get equal results. Rows with one doc_id and different texts are separate
    documents. Rows with a null doc_id take part but never name a component that has another
    id. Other columns are ignored.
    """
    return _components(docs, percent, width).select(
        "doc_id", "n_shingles", F.col("least.doc_id").alias("component_id"), F.col("doc_id").eqNullSafe(F.col("least.doc_id")).alias("kept"))


def without_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """`docs` with one document of each group of near-duplicates: the one with the least doc_id.

    Of rows that agree in doc_id and text, one stays. Rows with a null or repeated doc_id are told
    apart by their texts.
    """
    kept = _components(docs, percent, width=5).filter(_is_least()).select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_text")).distinct()
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_text"))
    return docs.join(kept, same, "left_semi").dropDuplicates(["doc_id", "text"])


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of all documents, linked from similarity 0.85."""
    return near_duplicates(read(spark, folder, "documents"), percent=85)
