"""Licenses in documents, found by a generalised suffix automaton of license wording.

The automaton knows every run of words that any of the license texts holds. Documents stream
through it word by word, which gives at each word the longest run ending there that some license
text holds too. Long runs are chained where they follow each other in the document as in the
license text, so wording with changed names, years or inserted words is still found. A chain
that covers enough of a license text is a find.

Two words that stand together in no license text end every run. Such pairs are told by array
operations over whole batches, so only stretches that may hold license wording are streamed.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.llm.common import map_batches, read
from tabml.llm.license_texts import LICENSES, PHRASES
from tabml.llm.words import Words, word_slices

#: What parts words: ASCII characters other than letters and digits.
PARTING = np.array([byte < 128 and not chr(byte).isalnum() for byte in range(256)])
#: Runs of fewer words are not chained.
SEED = 3
#: Most words of a document between two runs of a chain.
GAP = 20
#: Share of a license text's words that a chain must cover.
SHARE = 0.75

#: label, whether it is a phrase found word for word, first and last word, covered share of the license text
Find = tuple[str, bool, int, int, float]

_SCHEMA = "array<struct<label: string, phrase: boolean, first: long, last: long, share: double>>"
_TYPE = pa.list_(pa.struct([("label", pa.string()), ("phrase", pa.bool_()), ("first", pa.int64()), ("last", pa.int64()), ("share", pa.float64())]))


def _hashes(text: str) -> list[int]:
    return [h for part in word_slices(pa.array([text]), space=PARTING) for h in part.hash.tolist()]


class LicenseAutomaton:
    """A suffix automaton of all `licenses` (label, text) and `phrases` (phrase of two words or more, to label) together."""

    def __init__(self, licenses: list[tuple[str, str]] = LICENSES, phrases: dict[str, str] = PHRASES):
        texts, named = [_hashes(text) for _, text in licenses], [_hashes(phrase) for phrase in phrases]
        self.labels, self.sizes = [label for label, _ in licenses], [len(text) for text in texts]
        self.known = np.unique(np.array([h for text in texts + named for h in text], np.uint64))
        code = {h: i for i, h in enumerate(self.known.tolist())}
        self.pairs = np.zeros((len(code), len(code)), bool)
        self.naming = self.pairs.copy()
        self.next, self.link, self.length, self.ends = [{}], [-1], [0], [[]]
        for i, text in enumerate(texts + named):
            codes, state = [code[h] for h in text], 0
            self.pairs[codes[:-1], codes[1:]] = True
            for place, word in enumerate(codes):
                state = self._extend(state, word)
                if i < len(texts):
                    self.ends[state].append((i, place))
        order = sorted(range(1, len(self.next)), key=self.length.__getitem__)
        for state in reversed(order):  # a run stands wherever a longer one does that ends in it
            if self.length[self.link[state]] >= SEED:
                self.ends[self.link[state]] += self.ends[state]
        self.phrases: list[list[tuple[int, str]]] = [[] for _ in self.next]
        for text, label in zip(named, phrases.values(), strict=True):
            state = 0
            for h in text:
                state = self.next[state][code[h]]
            self.phrases[state].append((len(text), label))
            if len(text) > 1:
                self.naming[code[text[-2]], code[text[-1]]] = True
        for state in order:
            self.phrases[state] = self.phrases[state] + self.phrases[self.link[state]]

    def _extend(self, last: int, word: int) -> int:
        """The state of the text so far (state `last`) followed by `word`."""
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is not None:
            return self._split(last, word, known)
        new = self._state({}, 0, self.length[last] + 1)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            known = self.next[last][word]
            self.link[new] = known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        return new

    def _state(self, following: dict[int, int], link: int, length: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        self.ends.append([])
        return len(self.next) - 1

    def _split(self, last: int, word: int, known: int) -> int:
        """Give the shorter runs of `known`, those that follow `last`, a state of their own."""
        own = self._state(dict(self.next[known]), self.link[known], self.length[last] + 1)
        self.link[known] = own
        while last >= 0 and self.next[last].get(word) == known:
            self.next[last][word] = own
            last = self.link[last]
        return own

    def stream(self, codes: list[int]) -> list[tuple[int, int]]:
        """For each word the state and length of the longest run ending there that a license text holds."""
        out, state, length = [], 0, 0
        following, link, lengths = self.next, self.link, self.length
        for word in codes:
            while word not in following[state]:
                state = link[state]
                length = lengths[state]
            state = following[state][word]
            length += 1
            out.append((state, length))
        return out

    def stretches(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Codes of all words, and first and last word of each stretch that can hold a phrase or a long run."""
        at = np.minimum(np.searchsorted(self.known, words.hash), max(len(self.known) - 1, 0))
        if not len(at) or not len(self.known):
            return at, at[:0], at[:0]
        known = self.known[at] == words.hash
        joined = np.zeros(len(at) + 1, bool)  # whether word i goes on from word i - 1
        joined[1:-1] = known[1:] & known[:-1] & (words.doc[1:] == words.doc[:-1]) & self.pairs[at[:-1], at[1:]]
        first = np.flatnonzero(joined[1:] & ~joined[:-1])
        last = np.flatnonzero(joined[:-1] & ~joined[1:])
        naming = np.zeros(len(at) + 1, np.int64)
        naming[2:] = np.cumsum(self.naming[at[:-1], at[1:]])
        worth = (last - first + 1 >= SEED) | (naming[last + 1] > naming[first + 1])
        return at, first[worth], last[worth]


def chained(runs: list[tuple[int, int, int, int]], sizes: list[int]) -> list[tuple[int, int, int, float]]:
    """(license text, first word, last word, share) of the chains that cover enough of a license text.

    `runs` are (license text, its last word in the license text, its last word in the document, length),
    in document order. Of chains that overlap, the one covering most words stays.
    """
    by_text, best = defaultdict(list), {}
    for text, place, last, length in runs:
        covered, first = length, last - length + 1
        chain = by_text[text]
        for other_place, other_last, other_covered, other_first in reversed(chain):
            if last - length - other_last > GAP:
                break
            more = min(length, place - other_place, last - other_last)
            if more > 0 and other_covered + more > covered:
                covered, first = other_covered + more, other_first
        chain.append((place, last, covered, first))
        if covered >= SHARE * sizes[text] and covered > best.get((text, first), (0, 0))[0]:
            best[text, first] = covered, last
    found: list[tuple[int, int, int, float]] = []
    for (text, first), (covered, last) in sorted(best.items(), key=lambda c: (-c[1][0], c[0][1], c[0][0])):
        at = bisect_left(found, first, key=lambda f: f[1])
        if (at == len(found) or found[at][1] > last) and (at == 0 or found[at - 1][2] < first):
            found.insert(at, (text, first, last, min(1.0, covered / sizes[text])))
    return found


def license_finds(words: Words, automaton: LicenseAutomaton) -> list[list[Find]]:
    """Finds of each text, phrases first. Words are counted from 0 within a text."""
    codes, firsts, lasts = automaton.stretches(words)
    found: list[list[Find]] = [[] for _ in range(words.n_docs)]
    runs = defaultdict(list)
    for first, last in zip(firsts.tolist(), lasts.tolist(), strict=True):
        doc = int(words.doc[first])
        start = first - int(words.word_bounds[doc])
        states = automaton.stream(codes[first:last + 1].tolist())
        for i, (state, length) in enumerate(states):
            for size, label in automaton.phrases[state]:
                if size <= length:
                    found[doc].append((label, True, start + i - size + 1, start + i, 1.0))
            if length >= SEED and (i + 1 == len(states) or states[i + 1][1] <= length):
                runs[doc] += [(text, place, start + i, length) for text, place in automaton.ends[state]]
    for doc, own in runs.items():
        found[doc] += [(automaton.labels[text], False, first, last, share) for text, first, last, share in chained(own, automaton.sizes)]
    return found


def find_licenses(docs: DataFrame, licenses: list[tuple[str, str]] = LICENSES, phrases: dict[str, str] = PHRASES) -> DataFrame:
    """(doc_id, n_words, licenses) for each row of `docs` (doc_id, text, ...).

    `licenses` lists each find with its label, whether a phrase stands there word for word, its first and last
    word, and the share of the license text that is covered. Null and empty texts have no words and no
    finds. Repeated rows and null ids are rows like others. Other columns are not read, so
    their names can't clash.
    """
    automaton = LicenseAutomaton(licenses, phrases)
    names = ("label", "phrase", "first", "last", "share")

    def run(batch: pa.RecordBatch) -> dict:
        counts, found = [], []
        for part in word_slices(batch["text"], space=PARTING):
            counts += part.counts.tolist()
            found += [[dict(zip(names, find, strict=True)) for find in finds] for finds in license_finds(part, automaton)]
        return {"doc_id": batch["doc_id"], "n_words": pa.array(counts, pa.int64()), "licenses": pa.array(found, _TYPE)}

    key = dict(docs.dtypes)["doc_id"]
    return map_batches(docs.select("doc_id", "text"), run, f"doc_id {key}, n_words long, licenses {_SCHEMA}", ["doc_id", "n_words", "licenses"])


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Labels of the licenses in every document, how sure they are, and where phrases name one."""
    named = F.filter("licenses", lambda found: found["phrase"])

    def labels(found) -> F.Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda f: f["label"]))), ",")

    return find_licenses(read(spark, folder, "documents")).select(
        "doc_id", "n_words", F.size(named).cast("long").alias("n_base"),
        F.array_min(F.transform(named, lambda f: f["first"])).alias("first_word"),
        F.array_max(F.transform(named, lambda f: f["first"])).alias("last_word"),
        labels(named).alias("base_labels"), labels("licenses").alias("labels"),
        F.coalesce(F.array_max(F.transform("licenses", lambda f: f["share"])), F.lit(0.0)).alias("score"))
