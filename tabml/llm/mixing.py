"""Mixing sources to target weights by weighted fair queueing.

The documents of each source queue in a shuffled order. A document's virtual finish time
is the source's words up to and including it, divided by the source's target; a source
whose target exceeds its size queues again, up to `repeats` times. The mix takes documents
by finish time until the total budget is reached. As the targets add up to the budget, that is at time 1;
at any moment before, each source has been served in proportion to its target.

A long document can stand across time 1 and leave its source far from its target. It is passed over,
and later documents of the source that still fit are taken instead.

Running sums never gather a source in one task. The shuffled order is cut into about
sqrt(N) ranges, and a document's sum is that of the ranges before it plus a sum within its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabml.llm.common import checkpointed, read

WEIGHTS = (5, 2, 1)
REPEATS = 3
#: Most sources whose figures, some 100 bytes each, are sent to all tasks.
MOST_BROADCAST = 50_000
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, repeats: int = REPEATS) -> DataFrame:
    """Adds `target` to one row per source (source, source_size).

    Sources in code point order, null last, take the weights in turn and share the sum of all
    sizes by them. No target exceeds `repeats` times its source's size; what that frees
    goes to the others by weight. All sizes zero gives all targets zero.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    chosen = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    sized = sizes.withColumn("weight", chosen.cast("double")).withColumn("most", F.lit(float(repeats)) * F.col("source_size"))
    # sources reach their limit in the order of limit per weight; the rest share what is left
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    total = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.sum("source_size").over(total) - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
             / F.sum("weight").over(by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
    levelled = sized.withColumn("level", F.when(level < F.col("most") / F.col("weight"), level))
    # the first source below its limit fixes the level for all after it
    fixed = F.first("level", ignorenulls=True).over(by_limit.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (levelled.withColumn("target", F.coalesce(fixed * F.col("weight"), "most"))
            .drop("weight", "most", "level"))


def _last_turns(queued: DataFrame, sources: int) -> DataFrame:
    """(_name, _null, _upto, _besides): which documents each source's last turn takes.

    `queued` has each document's place `_served`, its source's size, and `_rest`, the words that the last turn may take.
    It takes all documents up to place `_upto`, and those at the places `_besides`. A long document across the end is
    passed over if the others suffice; if they don't, it is taken first. The room left is then filled in the
    order of the queue from the next words of the source: fifty times as many as there is room for, and a million at
    least. One task gets no more of a source than that. Sources that come out even have no row.
    """
    keys = ["_name", "_null"]

    def per_source(rows: DataFrame) -> DataFrame:
        """Sent to all tasks while that is small, so that a large source is not gathered in one."""
        return F.broadcast(rows) if sources <= MOST_BROADCAST else rows

    def across(rows: DataFrame, end: str) -> DataFrame:
        found = rows.filter(F.col("_served") > F.col(end)).groupBy(*keys, end, "source_size").agg(F.min(F.struct("_served", "size")).alias("_doc"))
        return found.select(*keys, end, "source_size", "_doc.*")

    needed = (F.col("size") <= F.col("_rest")) & (F.col("source_size") - F.col("size") < F.col("_rest"))
    ends = across(queued, "_rest").select(*keys, (F.col("_rest") - F.when(needed, F.col("size")).otherwise(0)).alias("_upto"),
                                          F.when(needed, F.array("_served")).otherwise(F.array().cast("array<long>")).alias("_first"))
    others = queued.join(per_source(ends), keys).filter(~F.array_contains("_first", F.col("_served")))
    room = across(others, "_upto").select(*keys, F.col("_served").alias("_across"), (F.col("_upto") - F.col("_served") + F.col("size")).alias("_room"))
    near = F.col("_served") - F.col("_across") <= F.greatest(50 * F.col("_room"), F.lit(1_000_000))
    later = others.join(per_source(room), keys).filter((F.col("_served") > F.col("_across")) & near & (F.col("size") <= F.col("_room")))

    def take(state: Column, doc: Column) -> Column:
        taken = F.struct((state["room"] - doc["size"]).alias("room"), F.concat(state["places"], F.array(doc["_served"])).alias("places"))
        return F.when(doc["size"] <= state["room"], taken).otherwise(state)

    start = F.struct(F.col("_room").alias("room"), F.array().cast("array<long>").alias("places"))
    in_turn = later.groupBy(*keys, "_room").agg(F.sort_array(F.collect_list(F.struct("_served", "size"))).alias("_docs"))
    fill = in_turn.select(*keys, F.aggregate("_docs", start, take)["places"].alias("_fill"))
    return ends.join(fill, keys, "left").select(*keys, "_upto", F.concat("_first", F.coalesce("_fill", F.array().cast("array<long>"))).alias("_besides"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, repeats: int = REPEATS, seed: int = 1) -> DataFrame:
    """`docs` (source, size, order_key, ...) with source_size, target, `copies`, the times a row is taken, and `finish`, their finish times.

    `order_key` must tell different documents apart; it fixes the shuffled order, so that reruns
    agree. Null sources are a source of their own. Rows of size zero are never taken. Equal rows
    queue one after another. Columns named source_size, target, copies or finish are replaced.
    """
    docs = docs.drop("source_size", "target", "copies", "finish")
    light = checkpointed(docs.select("source", "size", "order_key"))
    name = {"_name": F.coalesce("source", F.lit("")), "_null": F.col("source").isNull()}
    sizes = light.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    words = F.round("target").cast("long")
    targets = checkpointed(source_targets(sizes, weights, repeats).withColumns(name).withColumns({
        "_turns": F.coalesce(F.try_divide(words, "source_size"), F.lit(0.0)).cast("int"),
        "_rest": F.coalesce(F.try_mod(words, "source_size"), F.lit(0))}))
    rows, sources = targets.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    ranges = max(1, int(rows**0.5))
    shuffled = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "order_key"), 11) / F.lit(float(1 << 53))

    def queue(rows: DataFrame, sources: DataFrame) -> DataFrame:
        """Adds the columns of `sources`, and `_served`: the source's words up to and including the row."""
        keys = ["_name", "_null", "_range"]
        rows = rows.withColumns(name).withColumn("_at", shuffled).withColumn("_range", F.floor(F.col("_at") * ranges))
        sums = rows.groupBy(*keys).agg(F.sum("size").alias("_sum"))
        earlier = Window.partitionBy("_name", "_null").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
        sums = sums.withColumn("_before", F.coalesce(F.sum("_sum").over(earlier), F.lit(0))).join(sources, ["_name", "_null"])
        if "_besides" in sources.columns:
            within = F.filter("_besides", lambda place: (place > F.col("_before")) & (place <= F.col("_before") + F.col("_sum")))
            sums = sums.withColumn("_besides", within)
        own = Window.partitionBy(*keys).orderBy("_at", "order_key", "size").rowsBetween(Window.unboundedPreceding, 0)
        return (rows.withColumn("_own", F.sum("size").over(own)).join(sums.drop("_sum"), keys)
                .withColumn("_served", F.col("_before") + F.col("_own")).drop("_range", "_at", "_before", "_own"))

    queued = checkpointed(queue(light.filter("size > 0"), targets.select("_name", "_null", "_rest", "source_size")))
    planned = checkpointed(targets.drop("source", "n").join(_last_turns(queued, sources), ["_name", "_null"], "left")
                           .withColumn("_rest", F.coalesce("_upto", "_rest")).drop("_upto"))
    again = (F.col("_served") <= F.col("_rest")) | F.coalesce(F.array_contains("_besides", F.col("_served")), F.lit(False))
    turns = F.sequence(F.lit(0), F.lit(repeats - 1))
    finish = F.transform(F.slice(turns, 1, F.col("copies")), lambda turn: F.least((F.col("_served") + turn * F.col("source_size")) / F.col("target"), F.lit(1.0)))
    return (queue(docs, planned).withColumn("copies", F.when(F.col("size") > 0, F.col("_turns") + again.cast("int")).otherwise(0))
            .withColumn("finish", finish).drop("_name", "_null", "_turns", "_rest", "_besides", "_served"))


def repeat_by_weight(docs: DataFrame) -> DataFrame:
    """`docs` (doc_id, text, source, ...) with each row as many times as the mix takes it.

    Rows come in the order of their finish times, so that any beginning of the mix is mixed alike.
    """
    whole = with_words(docs.select("doc_id", "text", "source", F.struct("*").alias("_row"))).drop("doc_id", "text")
    mixed = mix_sources(whole).select("_row", "order_key", F.explode("finish").alias("finish"))
    return mixed.repartitionByRange("finish", "order_key").sortWithinPartitions("finish", "order_key").select("_row.*")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes of each document, with its source's size and target in words."""
    docs = with_words(read(spark, folder, "documents")).select("doc_id", "source", "size", "order_key")
    return mix_sources(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).cast("long").alias("taken"), "source")


def with_words(docs: DataFrame) -> DataFrame:
    """Adds `size`, the number of words (runs without ASCII white space), and `order_key`."""
    return docs.withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")).withColumn(
        "order_key", F.xxhash64("doc_id", "text"))
