"""Quality, language model, private data and secrets, on made-up rows."""

import re
import string
import time

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tabml.llm import language_model, private_data, quality, secrets
from tabml.llm.words import word_slices


def test_words_match_a_regular_expression():
    texts = ["", None, " a  b ", "É é\x0bx", "last\n", "AbC abc", "\x1f \x1c"]
    hashes = {}
    for part in word_slices(pa.array(texts), slice_bytes=4):
        for i in range(part.n_docs):
            own = part.hash[part.word_bounds[i]:part.word_bounds[i + 1]].tolist()
            words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), texts[part.first + i] or ""))
            assert len(own) == len(words)
            assert all(hashes.setdefault(w, h) == h for w, h in zip(words, own))
    assert len(set(hashes.values())) == len(hashes)


def test_quality_tells_junk_from_prose_it_has_not_seen(spark, odd_documents, no_documents):
    rng = np.random.default_rng(0)
    words = ["river", "house", "the", "of", "small", "stone", "garden", "and", "light", "a"]
    rows = [(i, " ".join(rng.choice(words, 60)) + "." if i % 2 else "BUY!! NOW!! " * 20 + str(i), i % 2) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    trees = quality.fit_quality(docs.drop("quality"), docs.filter("doc_id < 300").select("doc_id", "quality"))
    scored = quality.score_quality(docs.filter("doc_id >= 300"), trees, ["doc_id", "quality"]).collect()
    assert len(scored) == 100 and all((r.score >= 0.7) == bool(r.quality) for r in scored)
    odd = quality.score_quality(odd_documents, trees, ["doc_id"]).collect()
    assert len(odd) == odd_documents.count() and all(0 <= r.score <= 1 for r in odd)
    none = quality.fit_quality(no_documents, docs.limit(0).select("doc_id", "quality"))
    assert quality.score_quality(odd_documents, none, ["doc_id"]).first().score == 0.5


def test_language_model_is_normalised_and_counts_exactly(spark, odd_documents):
    rows = [(i, "the cat sat on the mat" if i % 2 else "die katze sass auf der matte") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = language_model.language_model_scores(docs, F.col("doc_id") % 10 == 0).collect()
    assert len(found) == 400 and {r.train_tokens for r in found} == {360 * 7 - 0}
    assert all(r.score > r.base_score and r.n_known == r.n_tokens == 7 for r in found)
    words = language_model.vocabulary(language_model.count_words(docs), 400)
    model, symbols = language_model.fit_language_model(docs, words), np.arange(len(words.shares()))
    for one, two in ((0, 0), (language_model.OWN, 0), (3, language_model.OWN + 4)):
        after = model.log_probabilities(symbols, np.full(len(symbols), one), np.full(len(symbols), two))
        assert abs(np.exp(after).sum() - 1) < 1e-6
    odd = language_model.language_model_scores(odd_documents, F.lit(False)).collect()
    assert len(odd) == odd_documents.count() and {r.n_tokens for r in odd if r.doc_id in (2, 3, 4)} == {1}
    assert len(language_model.language_model_scores(odd_documents, F.lit(True)).collect()) == odd_documents.count()


def test_words_of_their_own_grow_with_the_corpus(spark):
    def own_words(repeats):
        counts = spark.range(20_000).selectExpr("id as word", "id % 128 as class", f"{repeats} * (1 + 100000 div (id + 1)) as n")
        words = language_model.vocabulary(counts, 10)
        assert words.class_tokens.sum() + words.counts[words.symbols >= language_model.OWN].sum() + 10 == words.tokens
        return (words.symbols >= language_model.OWN).sum()

    few, many = own_words(1), own_words(20 * 64)
    assert few == language_model.LEAST_OWN < many and abs(own_words(20 * 64 * 8) - 2 * many) <= 2


def test_private_data_patterns_match_plain_expressions():
    chain = private_data.trained_chain()
    texts = ["a@b@c.d.e x.y@z a@b.c@d.e.f @a.b@c.d", "1.2.3.4.5.6.7.8 999.1.1.1 01.002.3.255", "4111 1111 1111 1111, 4111111111111112",
             "+1 (203) 555-0143. +12 +1234567", "9" * 50_000, "a" * 50_000 + "@", ""]
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    for text, spans in zip(texts, private_data.find_private(texts, chain), strict=True):
        if len(text) < 1000:
            assert [m.span() for m in email.finditer(text)] == [s[1:3] for s in spans if s[0] == "email" and s[3]]
    kinds = [[s[0] for s in spans if s[3]] for spans in private_data.find_private(texts, chain)]
    assert kinds[1:] == [["ip", "ip", "ip"], ["card"], ["phone"], [], [], []]


def test_private_data_model_finds_other_forms_and_leaves_plain_text():
    chain = private_data.trained_chain()
    texts = ["pay with 4111111111111111 5500005555555559 today", "ring (020) 7946 0018 now", "in 1999 there were 365 days, 12 months and 4.2.1"]
    found = [[(s[0], t[s[1]:s[2]]) for s in spans] for t, spans in zip(texts, private_data.find_private(texts, chain))]
    assert found == [[("card", "4111111111111111"), ("card", "5500005555555559")], [("phone", "(020) 7946 0018")], []]


def test_spelled_out_addresses_are_found_whole_and_in_capitals():
    made_up = ["anna at research dot northern dot laboratories dot example dot org", "ANNA AT MAIL DOT EXAMPLE DOT ORG"]
    found = private_data.find_private([f"so {address} then" for address in made_up], private_data.trained_chain())
    assert found == [[("email", 3, 3 + len(address), False)] for address in made_up]


def test_time_grows_with_the_length_of_texts_without_spaces():
    chain = private_data.trained_chain()

    def seconds(length):
        text = ("字" * 149 + "7") * (length // 150)
        start = time.process_time()
        assert private_data.find_private([text], chain) == [[]]
        return time.process_time() - start

    seconds(10_000)
    assert seconds(1_000_000) < 40 * max(seconds(100_000), 0.01)


def test_secret_network_keeps_its_recall_on_new_findings():
    network, rows = secrets.trained_network(), secrets.labelled_findings(1000, seed=77)
    scores = secrets.finding_scores(rows, network)  # 0 for a secret that is no candidate
    labels = np.array([r[3] for r in rows])
    assert (scores[labels == 1] >= network.threshold).mean() > 0.95
    assert (scores[labels == 0] >= network.threshold).mean() < 0.05


def test_secrets_of_letters_alone_are_found_and_long_words_stay():
    network, rng = secrets.trained_network(), np.random.default_rng(8)
    keys = ["".join(rng.choice(list(string.ascii_letters), 24)) for _ in range(100)]  # made up for this test
    found = secrets.find_secrets([f"Authorization: Bearer {key}" for key in keys], network)
    assert sum([s[:3] for s in spans] == [("other", 22, 46)] for spans in found) > 90
    prose = "Their responsibilities: internationalization, Geschwindigkeitsbegrenzung and straightforward-looking CONGRATULATIONS"
    assert secrets.find_secrets([prose], network) == [[]]


def test_secrets_far_into_a_long_run_are_found():
    network, rng = secrets.trained_network(), np.random.default_rng(9)
    path = "https://storage.example.com/customers/archive/2021/exports/monthly-report/private/download"
    keys = ["".join(rng.choice(list(string.ascii_letters + string.digits), 32)) for _ in range(100)]  # made up for this test
    found = secrets.find_secrets([f"{path}/{key} " for key in keys], network)
    assert sum(any(s[1] < len(path) < s[2] for s in spans) for spans in found) > 90
    assert secrets.find_secrets([path], network) == [[]]


def test_secrets_are_replaced_and_other_rows_stay(spark, odd_documents):
    made_up = spark.createDataFrame([(9, 'x Token = "abcdefgh1" y', "en", "a"), (10, "password: short", "en", "a")], odd_documents.schema)
    rows = secrets.without_secrets(made_up.unionByName(odd_documents)).collect()
    texts = {r.doc_id: r.text for r in rows}
    assert len(rows) == 12 and texts[9] == 'x Token = "[secret]" y' and texts[10] == "password: short" and texts[2] is None
