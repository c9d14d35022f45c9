"""Manifests compared with a tree built in one piece, on made-up rows."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tabml.llm import manifest

COLUMNS = ["doc_id", "lang", "text"]


def _digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    return _digest(*("-" if row[c] is None else f"{len(str(row[c]).encode())}:{row[c]}" for c in COLUMNS))


def _tree(leaves):
    """Root, and each leaf's siblings from the bottom up."""
    proofs, above, members = [[] for _ in leaves], leaves, [[i] for i in range(len(leaves))]
    while len(above) > 1:
        runs = [range(i, min(i + 8, len(above))) for i in range(0, len(above), 8)]
        for run in runs:
            for own in run:
                for leaf in members[own]:
                    proofs[leaf] += [above[i] for i in run if i != own]
        members = [[leaf for i in run for leaf in members[i]] for run in runs]
        above = [_digest(*(above[i] for i in run)) for run in runs]
    return above[0], proofs


def _by_hand(rows):
    groups = {}
    for r in rows:
        groups.setdefault(r["lang"], []).append((r["doc_id"] is not None, r["doc_id"] or 0, _leaf(r)))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [_tree([leaf for *_, leaf in sorted(groups[g])]) for g in names]
    root, upper = _tree([subroot for subroot, _ in trees])
    return sorted((leaf, subroot, root, _digest(*proof, *above)) for g, (subroot, proofs), above in zip(names, trees, upper)
                  for (*_, leaf), proof in zip(sorted(groups[g]), proofs))


@pytest.mark.parametrize("languages, rows", [(1, 1), (1, 8), (1, 9), (3, 700), (20, 300)])
@pytest.mark.parametrize("levels", [1, 4])
def test_manifest_equals_a_tree_built_in_one_piece(spark, languages, rows, levels):
    docs = [(i * 37 % 1009, f"l{i % languages}" if i % 5 else "l0", f"text É {i}") for i in range(rows)]
    found = manifest.dataset_manifest(spark.createDataFrame(docs, "doc_id long, lang string, text string"), COLUMNS, "lang", "doc_id", levels=levels)
    got = found.select("leaf", "subroot", "root", manifest.proof_digest("proof"), manifest.folded_root("leaf", "proof").alias("folded")).collect()
    assert sorted(tuple(r)[:4] for r in got) == _by_hand([dict(zip(COLUMNS, d)) for d in docs])
    assert all(r.folded == r.root for r in got)


def test_odd_rows_and_clashing_names(spark, odd_documents, no_documents):
    named = odd_documents.withColumn("proof", F.lit(1)).withColumn("_tree", F.lit("x")).withColumn("leaf", F.lit(None))
    for stored in (named.coalesce(1), named.repartition(5)):
        got = manifest.dataset_manifest(stored, COLUMNS, "lang", "doc_id").withColumn("p", manifest.proof_digest("proof")).collect()
        assert sorted((r.leaf, r.subroot, r.root, r.p) for r in got) == _by_hand([r.asDict() for r in odd_documents.collect()])
    assert manifest.dataset_manifest(no_documents, COLUMNS, "lang", "doc_id").count() == 0


def test_a_changed_row_leads_elsewhere(spark, odd_documents):
    rows = odd_documents.filter("text is not null").withColumn("now", manifest.row_digest("doc_id", "lang", F.upper("text")))
    found = manifest.dataset_manifest(rows, COLUMNS, "lang", "doc_id", keep=("now",)).collect()
    proven = spark.createDataFrame(found).select((F.col("now") == F.col("leaf")).alias("same"), (manifest.folded_root("now", "proof") == F.col("root")).alias("ok"))
    assert {tuple(r) for r in proven.collect()} == {(True, True), (False, False)}
