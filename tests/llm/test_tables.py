"""Near-duplicates, packing, sharding, mixing and vector search, on made-up rows."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabml.llm import metric_tree, mixing, near_duplicates, packing, projection_forest, sharding, tokens
from tabml.llm.vector_search import search_all


def _components(rows, percent):
    """Brute force over all pairs."""
    sets = []
    for _, text in rows:
        w = (text or "").lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    part = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * len(sets[i] | sets[j]) and part[i] != part[j]:
                part = [part[j] if p == part[i] else p for p in part]
    return {rows[i][0]: min(rows[j][0] for j in range(len(rows)) if part[j] == part[i]) for i in range(len(rows))}


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicates_equal_all_pairs(spark, percent):
    rng = np.random.default_rng(4)
    vocabulary = [f"w{i}" for i in range(500)]
    rows = []
    for group in range(6):
        base = rng.choice(vocabulary, 120)
        for _ in range(25):
            text = base.copy()
            text[rng.integers(0, 120, rng.integers(0, 5))] = "new" + str(len(rows))
            rows.append((len(rows) * 7 % 1009, " ".join(text)))
    rows += [(2001, "a b"), (2002, "A  b"), (2003, "a b c"), (2004, None), (2005, "")]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), percent).collect()
    assert {r.doc_id: r.component_id for r in found} == _components(rows, percent)


def test_near_duplicates_of_odd_and_no_rows(odd_documents, no_documents):
    found = near_duplicates.near_duplicates(odd_documents)
    assert found.count() == odd_documents.count()
    assert near_duplicates.near_duplicates(no_documents).count() == 0
    kept = near_duplicates.without_near_duplicates(odd_documents)
    assert kept.filter("doc_id = 1").count() == 1 and kept.columns == odd_documents.columns


def test_near_duplicates_without_ids_or_with_repeated_ones(spark):
    one, other, third = (" ".join(f"{name}{i}" for i in range(100)) for name in "abc")
    rows = [(None, one), (None, one + " end"), (7, other), (7, third), (3, third + " end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in near_duplicates.without_near_duplicates(docs).collect()]
    assert len(kept) == 3 and {(7, other), (3, third + " end")} < set(kept)


def test_packing_loses_no_token_and_respects_all_limits(odd_documents, no_documents):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.pack_documents(odd_documents, tokens=64, segments=3).collect()
    wanted = sorted([*plain.encode(r.text or "", add_special_tokens=False).ids, 1] for r in odd_documents.collect() if r.doc_id in (2, 3, 5, 6))
    pieces = {}
    for r in sorted((r for r in rows if r.doc_id in (2, 3, 5, 6)), key=lambda r: (r.doc_id, r.start)):
        assert r.start == len(pieces.setdefault(r.doc_id, []))
        pieces[r.doc_id] += np.frombuffer(r.ids, np.uint32).tolist()
    assert sorted(pieces.values()) == wanted
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, len(r.ids) // 4))
    for parts in by_sequence.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert len(parts) <= 3 and ends[-1] <= 64 and [o for o, _ in sorted(parts)] == [0, *ends[:-1]]
    assert packing.pack_documents(no_documents).count() == 0


def test_ids_equal_the_tokenizer_where_texts_hold_added_tokens():
    from tokenizers import Tokenizer

    path = tokens.vocabulary_path()
    plain = Tokenizer.from_file(path.replace(".tiktoken", ".json"))
    for text in ("a<|endoftext|>b", "<|endoftext|>", "one  <|endoftext|>  two\n<|endoftext|><|endoftext|>", "<|endoftext| >", "日本 <|endoftext|>é"):
        assert tokens.encode(text, path).tolist() == plain.encode(text, add_special_tokens=False).ids
    assert 50256 in tokens.encode("a<|endoftext|>b", path)


def test_packing_conversations_limits_loss_tokens(spark):
    turns = [(c, t, "assistant" if t % 2 else "user", "some words to say " * (c + 1)) for c in range(20) for t in range(4)]
    rows = packing.pack_conversations(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"),
                                      tokens=256, loss_tokens=100).groupBy("sequence_id").agg(F.sum("loss_tokens").alias("n")).collect()
    assert rows and max(r.n for r in rows) <= 100


def test_permutation_is_one_to_one():
    for n in (1, 2, 3, 17, 1000, 1025):
        assert sorted(sharding.permute(np.arange(n), n, 1).tolist()) == list(range(n))


def test_shards_do_not_depend_on_storage(odd_documents, no_documents):
    def places(df):
        return sorted((r.doc_id or 0, r.text or "", r.shard, r.slot) for r in sharding.shard_rows(df, 3, ["doc_id", "text"]).collect())
    one, other = places(odd_documents.coalesce(1)), places(odd_documents.repartition(5))
    assert one == other
    for shard in range(3):
        slots = sorted(p[3] for p in one if p[2] == shard)
        assert slots == list(range(len(slots))) and len(slots) in (3, 4)
    assert sharding.shard_rows(no_documents, 3, ["doc_id"]).count() == 0


def test_targets_fill_up_to_their_limits(spark):
    def by_hand(sizes, weights):
        names = sorted(sizes, key=lambda s: (s is None, s or ""))
        weight, left, out = {s: weights[i % len(weights)] for i, s in enumerate(names)}, dict(sizes), {}
        budget = sum(sizes.values())
        while left:
            level = (budget - sum(out.values())) / sum(weight[s] for s in left)
            full = [s for s in left if level * weight[s] > 3 * sizes[s]]
            if not full:
                return out | {s: level * weight[s] for s in left}
            out |= {s: 3.0 * sizes[s] for s in full}
            left = {s: n for s, n in left.items() if s not in full}
        return out
    for sizes in ({"a": 10, "b": 500, "c": 90, None: 400}, {"a": 0, "b": 7}, {"x": 5}, {"a": 1, "b": 1, "c": 1000, "d": 2, "e": 900}):
        rows = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
        wanted = by_hand(sizes, (5, 2, 1))
        assert all(abs(r.target - wanted[r.source]) < 1e-6 for r in rows)


def test_mix_comes_near_its_targets(spark, odd_documents, no_documents):
    rows = spark.range(3000).select("id", F.when(F.col("id") % 3 > 0, F.lit("a")).otherwise(F.lit("b")).alias("source"),
                                    (F.col("id") % 17 + 1).alias("size"), F.xxhash64("id").alias("order_key"))
    mixed = mixing.mix_sources(rows, weights=(1, 3))
    found = mixed.groupBy("source").agg(F.first("target").alias("t"), F.sum(F.col("copies") * F.col("size")).alias("n"), F.max("copies").alias("m")).collect()
    assert all(abs(r.n - r.t) < 40 and r.m <= 3 for r in found)
    assert mixed.exceptAll(mixing.mix_sources(rows.repartition(7), weights=(1, 3))).count() == 0
    assert mixing.repeat_by_weight(odd_documents).columns == odd_documents.columns
    assert mixing.repeat_by_weight(no_documents).count() == 0


def test_a_long_document_does_not_keep_its_source_from_its_target(spark):
    rows = [(i, "w " * (5000 if i == 0 else 100 + i % 90), "a" if i < 60 else "b") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for seed in range(4):
        mixed = mixing.mix_sources(mixing.with_words(docs), weights=(1, 4), seed=seed)
        found = mixed.groupBy("source").agg(F.first("target").alias("t"), F.sum(F.col("copies") * F.col("size")).alias("n")).collect()
        assert all(r.t - 100 < r.n <= r.t + 1 for r in found), found


def test_mixing_keeps_columns_named_like_its_own(spark):
    docs = spark.createDataFrame([(i, "some words", "a", "keep me", i, i, i, i) for i in range(5)],
                                 "doc_id long, text string, source string, target string, copies int, size int, order_key int, finish int")
    assert sorted(mixing.repeat_by_weight(docs).collect()) == sorted(docs.collect())


def _vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>")


def test_metric_tree_equals_brute_force(spark):
    rng = np.random.default_rng(6)
    rows = [(i, rng.normal(size=12).tolist()) for i in range(1500)] + [(i, [0.5] * 12) for i in range(1500, 2000)]
    x = np.floor(1024 * np.array([r[1] for r in rows], np.float32).astype(float))
    odd = [(3000, None), (3100, [1.0, None]), (3200, [float("nan")]), (3300, [float("inf")])]
    found = search_all(_vectors(spark, rows + odd), F.col("vec_id") % 100 == 0, metric_tree.MetricTree, 10, "long").collect()
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in found}
    assert len(found) == len(got) == 200
    for q in range(0, 2000, 100):
        scores = x @ x[q]
        order = [i for i in np.lexsort((np.arange(2000), -scores)) if i != q][:10]
        assert [got[q, k + 1] for k in range(10)] == [(i, int(scores[i])) for i in order]


def test_projection_forest_recall(spark, data_root):
    rows = spark.read.parquet(os.path.join(data_root, "sf0.1", "embeddings.parquet"))
    found = search_all(rows, F.col("vec_id") % 50 == 0, projection_forest.ProjectionForest, 5, "double", nonzero=True).collect()
    table = rows.toPandas()
    x, ids = np.stack(table.embedding).astype(float), table.vec_id.to_numpy()
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    got, hits, n = {(r.query_id, r.vec_id) for r in found}, 0, 0
    for i in np.flatnonzero(ids % 50 == 0):
        scores = x @ x[i]
        scores[i] = -2
        best = np.argsort(-scores)[:5]
        hits, n = hits + sum((ids[i], ids[j]) in got for j in best), n + 5
    assert hits / n >= 0.9


def test_few_vectors_find_what_there_is(spark):
    rows = _vectors(spark, [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (1, [0.0, 0.0]), (2, [1.0, 1.0, 1.0])])
    found = search_all(rows, F.col("vec_id") % 50 == 0, projection_forest.ProjectionForest, 5, "double", nonzero=True).collect()
    assert sorted((r["rank"], r.vec_id) for r in found) == [(1, 0), (1, 0), (2, 2), (2, 2)]
    assert search_all(rows.limit(0), F.lit(True), metric_tree.MetricTree, 5, "long").count() == 0
