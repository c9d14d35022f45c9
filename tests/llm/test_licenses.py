"""License finds compared with plain expressions and with license texts that were changed, on made-up rows."""

import re

import numpy as np
import pyarrow as pa
import pytest

from tabml.llm import licenses
from tabml.llm.license_texts import LICENSES, PHRASES
from tabml.llm.words import word_slices


def _words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def _found(texts, automaton, slice_bytes=1 << 21):
    return [finds for part in word_slices(pa.array(texts, pa.string()), slice_bytes, licenses.PARTING)
            for finds in licenses.license_finds(part, automaton)]


def test_phrases_equal_a_plain_search():
    rng = np.random.default_rng(3)
    pool = ["MIT", "mit", "License", "license", "apache", "general", "public", "Public", "the", "software", "é", "of", "x1", "gpl"]
    texts = [" -\n".join(rng.choice(pool, int(n))) for n in rng.integers(0, 60, 300)] + ["", None, "MIT\x00License", "mit license" * 2]
    for text, finds in zip(texts, _found(texts, licenses.LicenseAutomaton(), 100), strict=True):
        words = _words(text)
        wanted = sorted((i, label) for phrase, label in PHRASES.items() for i in range(len(words))
                        if words[i:i + len(phrase.split())] == phrase.split())
        assert sorted((first, label) for label, phrase, first, _, _ in finds if phrase) == wanted


def test_streaming_gives_the_longest_run_that_a_license_text_holds():
    automaton = licenses.LicenseAutomaton([("a", "a b c a b d"), ("b", "b c b a"), ("c", "c a b d b c b a")], {})
    texts = ["a b c a b d", "b c b a", "c a b d b c b a"]
    held = {tuple(t.split()[i:j]) for t in texts for i in range(9) for j in range(i + 1, 9)}
    code = {int(h): i for i, h in enumerate(automaton.known)}
    rng = np.random.default_rng(1)
    for _ in range(200):
        words = rng.choice(list("abcd"), 12).tolist()
        lengths = [n for _, n in automaton.stream([code[licenses._hashes(w)[0]] for w in words])]
        assert lengths == [max(n for n in range(i + 2) if not n or tuple(words[i + 1 - n:i + 1]) in held) for i in range(12)]


@pytest.mark.parametrize("place", range(len(LICENSES)))
def test_each_license_is_found_within_other_words(place):
    label, text = LICENSES[place]
    words, automaton = text.split(), licenses.LicenseAutomaton()
    changed = words[:len(words) // 2] + (["Jane", "Doe"] if len(words) > 20 else []) + words[len(words) // 2:]
    whole, spoilt, none = _found(["intro words " * 50 + text + " tail" * 50, " ".join(["start", *changed]), " ".join(words[::2])], automaton)
    assert (label, 100) in {(f[0], f[2]) for f in whole if not f[1]}
    assert label in {f[0] for f in spoilt if not f[1]}
    assert not [f for f in none if not f[1]]


def test_long_repetitive_texts_take_time_in_proportion():
    text = (LICENSES[0][1] + " something else ") * 2000
    found, = _found([text], licenses.LicenseAutomaton())
    assert sum(not f[1] for f in found) == 2000


def test_odd_and_no_documents(spark, odd_documents, no_documents):
    rows = licenses.find_licenses(odd_documents.withColumnRenamed("source", "licenses")).collect()
    assert len(rows) == odd_documents.count() and all(r.licenses == [] for r in rows)
    assert sorted(r.n_words for r in rows) == sorted(len(_words(r.text)) for r in odd_documents.collect())
    assert licenses.find_licenses(no_documents).count() == 0


def test_documents_of_the_corpus(spark, small_dir):
    rows = {r.doc_id: r for r in licenses.document_licenses(spark, small_dir).collect()}
    texts = spark.read.parquet(f"{small_dir}/documents.parquet").collect()
    assert len(rows) == len(texts)
    for r in texts:
        words, own = _words(r.text), rows[r.doc_id]
        places = sorted((i, label) for phrase, label in PHRASES.items() for i in range(len(words))
                        if words[i:i + len(phrase.split())] == phrase.split())
        assert (own.n_words, own.n_base) == (len(words), len(places))
        assert (own.first_word, own.last_word) == ((places[0][0], places[-1][0]) if places else (None, None))
        assert own.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(own.base_labels.split(",")) <= set(own.labels.split(",")) | {""} and 0 <= own.score <= 1
        assert ("cc-by-nc" in own.labels.split(",")) == ("CC BY-NC" in (r.text or ""))
