"""Whole jobs over the sample and odd corpora, compared with plain calculations."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from tabml.llm import language_model, mixing, near_duplicates, packing, private_data, quality, secrets, sharding

FOLDERS = ["sf0.001", "odd"]
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module", params=FOLDERS)
def corpus(request, spark, data_root):
    path = os.path.join(data_root, request.param)
    return path, {r.doc_id: r for r in spark.read.parquet(f"{path}/documents.parquet").collect()}


def _rows(job, spark, corpus):
    path, docs = corpus
    rows = job(spark, path).collect()
    assert {r.doc_id for r in rows} == set(docs)
    return rows


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _remainder(doc_id, modulus):
    return zlib.crc32(str(doc_id).encode()) % modulus


def _luhn(digits):
    each = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in each) % 10 == 0


def _plain_private(text):
    def digits(m):
        return re.sub("[^0-9]", "", m[0])
    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and _luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15)]
    return [(kind, *m.span()) for kind, pattern, fits in kinds for m in re.finditer(pattern, text) if fits(m)]


def _plain_secrets(text):
    assign = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [(m.start(), 0, "assign", m.end()) for m in re.finditer(assign, text, re.A) if len(m[2]) >= 8]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


@pytest.mark.parametrize("job, plain", [(private_data.document_private_data, _plain_private), (secrets.document_secrets, _plain_secrets)])
def test_patterns_find_what_plain_expressions_find(spark, corpus, job, plain):
    for r in _rows(job, spark, corpus):
        wanted = plain(corpus[1][r.doc_id].text or "")
        listed = [":".join(map(str, span)) for span in wanted]
        assert r.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(r.spans.split(",")) and sum(v for k, v in r.asDict().items() if k.startswith("n_")) == len(wanted)


def test_word_counts_give_the_base_score(spark, corpus):
    tokens = {i: [*WORD.findall(_lower(r.text)), None] for i, r in corpus[1].items()}
    counts = Counter(t for i, words in tokens.items() if _remainder(i, 10) for t in words)
    total = sum(counts.values())
    for r in _rows(language_model.document_scores, spark, corpus):
        own = tokens[r.doc_id]
        score = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in own)
        assert (r.held_out, r.n_tokens, r.train_tokens) == (_remainder(r.doc_id, 10) == 0, len(own), total)
        assert r.n_known == sum(counts[t] > 0 for t in own) and r.base_score == pytest.approx(score) and r.score < 0


def test_quality_is_scored_for_all(spark, corpus):
    for r in _rows(quality.document_quality, spark, corpus):
        assert r.held_out == (_remainder(r.doc_id, 4) == 2) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.7)


def test_pieces_hold_every_token_once(spark, corpus):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in _rows(packing.packed_documents, spark, corpus):
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, own in pieces.items():
        ids, at = np.array([*plain.encode(corpus[1][i].text or "", add_special_tokens=False).ids, 1], "<u4"), 0
        for r in sorted(own, key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(ids[at:at + r.length].tobytes()))
            at += r.length
        assert at == len(ids)
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 2048


def test_shards_are_even_and_sizes_right(spark, corpus):
    rows, slots = _rows(sharding.document_shards, spark, corpus), defaultdict(list)
    for r in rows:
        data = (corpus[1][r.doc_id].text or "").encode()
        assert (r["size"], r.text_crc32) == (len(data) + 1, zlib.crc32(data))
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sorted(slots) == list(range(8)) and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_sources_come_near_their_targets(spark, corpus):
    targets, taken, sizes = {}, Counter(), defaultdict(list)
    for r in _rows(mixing.mixed_documents, spark, corpus):
        assert r["size"] == len(WORD.findall(corpus[1][r.doc_id].text or "")) and r.taken <= 3 * r["size"]
        targets[r.source] = r.target
        taken[r.source] += r.taken
        sizes[r.source].append(r["size"])
    # a source of ten documents can only come within a document of its target
    assert all(abs(taken[s] - t) <= max(0.02 * t, np.median(sizes[s])) for s, t in targets.items())


def test_components_join_documents_alike_in_shingles(spark, corpus):
    sets = {}
    for i, r in corpus[1].items():
        w = WORD.findall(_lower(r.text))
        sets[i] = {tuple(w[j:j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    least, holders = {i: i for i in sets}, defaultdict(list)

    def root(i):
        while least[i] != i:
            i = least[i]
        return i

    for i, own in sets.items():
        shared = Counter(j for s in own for j in holders[s])
        for j, both in shared.items():
            if 100 * both >= 85 * (len(own) + len(sets[j]) - both):
                a, b = sorted((root(i), root(j)))
                least[b] = a
        for s in own:
            holders[s].append(i)
    for r in _rows(near_duplicates.document_components, spark, corpus):
        assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), root(r.doc_id), root(r.doc_id) == r.doc_id)


def test_pipeline_stages_take_effect(spark, data_root):
    path = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{path}/documents.parquet")
    kept = {name: None for name, _ in corpus_pipeline.STAGES}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, path)
        assert after.columns == docs.columns
        docs = spark.createDataFrame(after.collect(), docs.schema)
        kept[name] = Counter(r.doc_id for r in docs.select("doc_id").collect())
    assert set(kept["near_duplicates"]) < set(kept["quality"]) and kept["secrets"] == kept["near_duplicates"]
    assert max(kept["mixing"].values()) <= 3 and not any(_plain_secrets(r.text or "") for r in docs.select("text").collect())
    packed = corpus_pipeline.run(spark, path)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == set(kept["mixing"])
