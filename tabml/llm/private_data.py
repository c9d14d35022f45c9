"""Personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

Patterns find the plain forms. A linear-chain conditional random field over the shapes of words
finds others: spelled-out addresses, numbers written in groups without a country code, or
numbers so close together that a pattern takes them for one. It is trained from the small table
below, and decodes the surroundings of every digit, @ and spelled-out address, many at a time.
What it marks counts only if it has the right number of digits and, for cards, their checksum.
"""

from __future__ import annotations

import functools
import itertools
import re
import zlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.llm.common import read
from tabml.llm.spans import Span, apart_from, count_of, listed, of_patterns, with_spans

KINDS = ("email", "ip", "card", "phone")

# Each is linear in the text's length. An address is found from its @, and its left side added.
_domain = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_local = re.compile(r"[A-Za-z0-9._%+-]")
_ip = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_card = re.compile(r"[0-9](?:[ -]?[0-9])+")
_phone = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_digits = re.compile("[^0-9]+")


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _small(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) <= 3 and int(part or 0) <= 255


def by_patterns(text: str) -> list[Span]:
    """Leftmost spans of each kind that don't overlap, in the order of KINDS."""
    out, done = [], 0
    if "@" in text:
        for m in _domain.finditer(text):
            start = m.start()
            while start > done and _local.match(text[start - 1]):
                start -= 1
            if start < m.start():
                out.append(("email", start, m.end(), True))
                done = m.end()
    out += [("ip", *m.span(), True) for m in _ip.finditer(text) if all(map(_small, m.groups()))]
    for m in _card.finditer(text):
        digits = _digits.sub("", m[0])
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            out.append(("card", *m.span(), True))
    if "+" in text:
        out += [("phone", *m.span(), True) for m in _phone.finditer(text) if 8 <= len(_digits.sub("", m[0])) <= 15]
    return out


#: Made-up lines; {kind|words} marks personal data.
LABELLED = """
write to {email|jo.field at mail dot example dot org} today
reach me: {email|kim (at) example (dot) com}
{email|sam [at] mail [dot] example [dot] net} for the rota
mail {email|lee.w@example.org} or {email|pat_3@mail.example.com} instead
mail {email|ann at example dot com}
please write {email|bo at mail dot example dot org} or call
WRITE TO {email|JO.FIELD AT MAIL DOT EXAMPLE DOT ORG} TODAY
ask {email|max at news dot office dot company dot example dot org} for news
LOOK AT THE DOT ON THE MAP
we meet at noon, the dot on the map marks the door
she looked at the dot and left at 9
look at page 12 and at table 3
the server {ip|10.20.30.40} went down
from {ip|192.0.2.17} to {ip|198.51.100.4} in 3 hops
version 2.3.1 replaces 2.3.0 and 1.10
build 4.1.2.9001 was tagged on 2023-04-11
card {card|4111 1111 1111 1111} expires 09/27
charge {card|5500005555555559} {card|4012888888881881} at once
old card {card|3782 822463 10005} please
lorem {card|4111-1111-1111-1111} ipsum {phone|+44 20 7946 0018} dolor
ver {card|4012888888881881} {phone|+1 (203) 555-0143} ein
enti {phone|+1 (203) 555-0143} {card|5500005555555559} das
oner {phone|+1 (415) 555-0101} {phone|+1 (415) 555-0102} thand
call {phone|(020) 7946 0018} after six
tel. {phone|020 7946 0018} or fax {phone|020 7946 0019}
phone: {phone|203-555-0143}
my mobile is {phone|07700 900123} now
ring {phone|203.555.0143} ext 12
tel {phone|0049 30 901820} in Berlin
order 20230411 holds 120 items at 15.50 each
invoice 2023-000123 of 2023-04-11 over 1,250.00
in 1999 there were 365 days and 12 months
room 101, floor 3, gate B12
isbn 978-3-16-148410-0 costs 12.99
parcel 00340434161094042557 left on 11.04.2023
token = "9f86d081884c7d659a2feaa0c55ad015" was rotated
commit 4b825dc642cb6eb9a060e54bf8d69288fbee4904 fixes it
score 3:2 after 90 minutes and 5 seconds
between 10 and 20 of 300 rows were 4 km apart
from 09:30 to 17:45 on 12/05/2022
@everyone see section 4.2.1
sums of 100 200 300 400 500 600 were paid
steps 1 2 3 4 5 6 7 8 9 10 follow
""".strip().split("\n")

_CUES = {"at", "(at)", "[at]", "dot", "(dot)", "[dot]", "tel", "phone", "call", "ring", "mobile", "fax", "card", "mail",
         "ip", "server", "version", "isbn", "order", "invoice", "parcel", "commit", "token", "build"}
_TAGS = ["", *(f"{place}{kind}" for kind in KINDS for place in "BI")]
_FEATURES = 1 << 12
_word = re.compile(r"\S+")
_runs = re.compile(r"(.)\1+")
_letters, _capitals, _figures = re.compile(r"[^\W\d_A-Z]"), re.compile(r"[A-Z]"), re.compile(r"[0-9]")
_marked = re.compile(r"\{(\w+)\|([^}]*)\}")


def _traits(word: str) -> list[str]:
    """What a word says of itself: its shape, its shape without repeats, its digits, and a few words as such."""
    shape = _figures.sub("9", _capitals.sub("A", _letters.sub("a", word[:64])))
    plain = word.lower().strip(".,:;\"'")
    return [f"s{shape[:24]}", f"r{_runs.sub(r'\1', shape)}", f"d{min(shape.count('9'), 20)}", f"w{plain if plain in _CUES else ''}"]


def _features(words: list[str]) -> np.ndarray:
    """Hashed features of each word: its own traits and those of its neighbours."""
    own = [["^"] * 4, ["^"] * 4, *map(_traits, words), ["$"] * 4, ["$"] * 4]
    rows = []
    for i in range(2, len(own) - 2):
        named = [*own[i], *(f"-{t}" for t in own[i - 1][1:]), *(f"+{t}" for t in own[i + 1][1:]),
                 f"--{own[i - 2][3]}", f"++{own[i + 2][3]}", "always"]
        rows.append([zlib.crc32(n.encode("utf-8", "replace")) % _FEATURES for n in named])
    return np.array(rows, np.int64)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


class Chain:
    """A linear-chain conditional random field: weights of features by tag, and of tag pairs."""

    def __init__(self):
        tags = len(_TAGS)
        self.emit, self.move = np.zeros((_FEATURES, tags)), np.zeros((tags, tags))
        # a span goes on only from its own kind
        self.barred = np.array([[b[:1] == "I" and a[1:] != b[1:] for b in _TAGS] for a in _TAGS]) * -1e4

    def _padded(self, sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.array([len(s) for s in sequences])
        scores = np.zeros((len(sequences), sizes.max(), len(_TAGS)))
        for i, s in enumerate(sequences):
            scores[i, :len(s)] = self.emit[s].sum(axis=1)
        scores[:, 0, [t[:1] == "I" for t in _TAGS]] -= 1e4
        return scores, sizes

    def fit(self, sequences: list[np.ndarray], tags: list[np.ndarray], steps: int = 150, rate: float = 0.1, decay: float = 2e-3) -> "Chain":
        """Climb the likelihood of the labelled sequences, all at once (Adam)."""
        n, m, v = len(sequences), [np.zeros_like(w) for w in (self.emit, self.move)], [np.zeros_like(w) for w in (self.emit, self.move)]
        for step in range(1, steps + 1):
            scores, sizes = self._padded(sequences)
            move, length = self.move + self.barred, scores.shape[1]
            ahead, back = np.empty_like(scores), np.zeros_like(scores)
            ahead[:, 0] = scores[:, 0]
            for t in range(1, length):
                ahead[:, t] = _log_sum(ahead[:, t - 1, :, None] + move, 1) + scores[:, t]
            for t in range(length - 2, -1, -1):
                onward = _log_sum(move + (scores[:, t + 1] + back[:, t + 1])[:, None, :], 2)
                back[:, t] = np.where((t + 1 < sizes)[:, None], onward, 0)
            total = _log_sum(ahead[np.arange(n), sizes - 1], 1)
            slopes = [-decay * n * self.emit, -decay * n * self.move]
            for i, (s, y) in enumerate(zip(sequences, tags, strict=True)):
                k = len(s)
                share = -np.exp(ahead[i, :k] + back[i, :k] - total[i])
                share[np.arange(k), y] += 1
                np.add.at(slopes[0], s.ravel(), np.repeat(share, s.shape[1], axis=0))
                if k > 1:
                    pairs = ahead[i, :k - 1, :, None] + move + (scores[i, 1:k] + back[i, 1:k])[:, None, :] - total[i]
                    slopes[1] -= np.exp(pairs).sum(axis=0)
                    np.add.at(slopes[1], (y[:-1], y[1:]), 1)
            for w, g, a, b in zip((self.emit, self.move), slopes, m, v, strict=True):
                a += 0.1 * (g - a)
                b += 0.01 * (g * g - b)
                w += rate * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.99**step)) + 1e-8)
        return self

    def decode(self, sequences: list[np.ndarray]) -> list[np.ndarray]:
        """The likeliest tags of each sequence (Viterbi), for sequences of like length together."""
        out: list[np.ndarray] = [np.zeros(0, np.int64)] * len(sequences)
        order = sorted(range(len(sequences)), key=lambda i: len(sequences[i]))
        move, first = self.move + self.barred, 0
        while first < len(order):
            last, longest = first, len(sequences[order[first]])
            while last < len(order) and len(sequences[order[last]]) <= 2 * longest and (last - first) * longest < 50_000:
                last += 1
            some = order[first:last]
            scores, sizes = self._padded([sequences[i] for i in some])
            best, came = scores[:, 0], np.zeros(scores.shape, np.int8)
            kept = [best]
            for t in range(1, scores.shape[1]):
                ways = best[:, :, None] + move
                came[:, t] = ways.argmax(axis=1)
                best = ways.max(axis=1) + scores[:, t]
                kept.append(best)
            for row, i in enumerate(some):
                tags = np.empty(sizes[row], np.int64)
                tags[-1] = kept[sizes[row] - 1][row].argmax()
                for t in range(sizes[row] - 1, 0, -1):
                    tags[t - 1] = came[row, t, tags[t]]
                out[i] = tags
            first = last
        return out


def labelled_words(line: str) -> tuple[list[str], np.ndarray]:
    """The words of a labelled line and their tags."""
    words, tags, at = [], [], 0
    for m in [*_marked.finditer(line), None]:
        plain = line[at:m.start() if m else None].split()
        words += plain
        tags += [0] * len(plain)
        if m:
            own = m[2].split()
            words += own
            tags += [_TAGS.index(("I" if i else "B") + m[1]) for i in range(len(own))]
            at = m.end()
    return words, np.array(tags)


@functools.cache
def trained_chain() -> Chain:
    pairs = [labelled_words(line) for line in LABELLED]
    return Chain().fit([_features(words) for words, _ in pairs], [tags for _, tags in pairs])


_cue = re.compile(r"(?i:[0-9@]+|[\[(](?:at|dot)[\])]| at (?=\S+ (?:\S+ )?dot )| dot )")
#: Characters on either side of a cue that are decoded with it.
_AROUND = 40


def _surroundings(text: str) -> list[tuple[int, int]]:
    """Stretches of whole words around all cues; those that meet are one."""
    out: list[list[int]] = []
    for m in _cue.finditer(text):
        if out and m.end() + _AROUND <= out[-1][1]:
            continue
        start = max(0, m.start() - _AROUND)
        if out and start <= out[-1][1]:
            out[-1][1] = m.end() + _AROUND
        else:
            out.append([start, m.end() + _AROUND])
    return [(a, min(b, len(text))) for a, b in out]


def _right_form(kind: str, text: str) -> bool:
    digits = _digits.sub("", text)
    if kind == "card":
        return 13 <= len(digits) <= 19 and passes_luhn(digits)
    if kind == "phone":
        return 8 <= len(digits) <= 15
    if kind == "ip":
        return bool(m := _ip.fullmatch(text)) and all(map(_small, m.groups()))
    return bool(re.search(r"(?i)@|\bat\b", text)) and bool(re.search(r"(?i)\.|\bdot\b", text))


def find_private(texts: list[str], chain: Chain) -> list[list[Span]]:
    """Spans of each text, ordered by kind and start. The patterns' spans all stay."""
    found = [by_patterns(text) for text in texts]
    places: list[tuple[int, list[re.Match]]] = []
    for i, text in enumerate(texts):
        done = 0  # where the words end that are to be decoded already
        for start, end in _surroundings(text):
            while start > done and not text[start - 1].isspace():  # whole words
                start -= 1
            words = list(itertools.takewhile(lambda m: m.start() < end, _word.finditer(text, max(start, done))))
            if done and start <= done:
                places[-1][1].extend(words)
            elif words:
                places.append((i, words))
            done = words[-1].end() if words else done
    sequences = [_features([m[0] for m in words]) for _, words in places]
    for (i, words), tags in zip(places, chain.decode(sequences), strict=True):
        begins = [t for t in range(len(tags)) if _TAGS[tags[t]][:1] == "B"]
        for t in begins:
            last = t
            while last + 1 < len(tags) and _TAGS[tags[last + 1]][:1] == "I":
                last += 1
            start, end = words[t].start(), words[last].end()
            while end > start and texts[i][end - 1] in ".,:;!?\"'*#%&$|<>":
                end -= 1
            while start < end and texts[i][start] in "\"'*#%&$|<>":
                start += 1
            kind = _TAGS[tags[t]][1:]
            if _right_form(kind, texts[i][start:end]) and apart_from(found[i], start, end):
                found[i].append((kind, start, end, False))
    return [sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1])) for spans in found]


def private_spans(docs: DataFrame) -> DataFrame:
    """`docs` with `spans`, the personal data in each whole text. Null and empty texts have none."""
    chain = trained_chain()
    return with_spans(docs, lambda texts: find_private(texts, chain))


def document_private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents: counts of what patterns find, and the list of all spans."""
    found = private_spans(read(spark, folder, "documents").select("doc_id", "text")).drop("text")
    return found.select("doc_id", *(count_of(kind).alias(f"n_{kind}") for kind in KINDS),
                        F.sha2(listed(of_patterns()), 256).alias("base_sha256"), listed("spans").alias("spans"))
