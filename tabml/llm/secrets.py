"""Secrets in texts: passwords, keys and tokens.

Patterns find assignments of named secrets, cloud access keys and long hexadecimal runs. A small
character-level convolutional network judges every other run of characters that could be a
secret, together with the characters around it. It is trained in numpy on labelled findings, its
scores are calibrated on findings held out of training, and the threshold is the highest that
still finds the required share of them.
"""

from __future__ import annotations

import functools
import itertools
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.llm.common import map_batches, read
from tabml.llm.spans import Span, apart_from, count_of, listed, of_patterns, redacted, with_spans

KINDS = ("assign", "access", "hex", "other")
RECALL = 0.98
#: Characters that the network sees at once: before a place in a candidate, and from there on.
BEFORE, AFTER = 32, 64
#: From one place to the next. Each character of a candidate is seen with this many on either side.
STEP = 32
#: The shortest candidate, and how much of a secret a window must show to be an example of one.
LEAST = 12

_assign = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_access = re.compile(r"AKIA[A-Z0-9]+")
_hex = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
_start = re.compile(r"[0-9]|[A-Za-z+/_=~-]{%d}" % LEAST)
_inside = frozenset(string.ascii_letters + string.digits + "+/_=~-")
_onward = re.compile(r"[A-Za-z0-9+/_=~.-]*")


def by_patterns(text: str) -> list[Span]:
    """Leftmost spans of each kind that don't overlap with their own kind."""
    out = [("assign", *m.span(), True) for m in _assign.finditer(text) if len(m[1]) >= 8]
    out += [("access", *m.span(), True) for m in _access.finditer(text) if len(m[0]) >= 16]
    return out + [("hex", *m.span(), True) for m in _hex.finditer(text)]


def candidates(text: str) -> Iterator[tuple[int, int]]:
    """Runs of at least LEAST characters, without a break, that hold a letter. Long words are among them."""
    at = 0
    while m := _start.search(text, at):
        start = m.start()
        while start > at and text[start - 1] in _inside:
            start -= 1
        end = _onward.match(text, m.start()).end()
        at = end
        while end > start and text[end - 1] in ".-=/":
            end -= 1
        if end - start >= LEAST and any(c.isalpha() for c in text[start:end]):
            yield start, end


_CODES = np.full(128, 1, np.int64)  # 0: no character
for _i, _c in enumerate(string.ascii_lowercase + string.ascii_uppercase + string.digits + " \n\"'=:/+-_.,;()[]{}<>@#$%&*!?|\\~`"):
    _CODES[ord(_c)] = _i + 2
_ALPHABET = int(_CODES.max()) + 1


def window(text: str, start: int, end: int, at: int) -> np.ndarray:
    """Character codes around place `at` of a candidate. Those of the candidate itself are shifted, to tell them apart."""
    out = np.zeros(BEFORE + AFTER, np.int64)
    first = max(0, at - BEFORE)
    seen = np.frombuffer(text[first:at + AFTER].encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where(seen < 128, _CODES[np.minimum(seen, 127)], 1)
    codes[max(0, start - first):end - first] += _ALPHABET
    place = BEFORE - (at - first)
    out[place:place + len(codes)] = codes
    return out


#: Forms of made-up findings: a context, and the alphabet and length of what stands at {}.
_ALNUM, _HEX = string.ascii_letters + string.digits, string.digits + "abcdef"
_SECRET = [
    ("Authorization: Bearer {}", _ALNUM + "_-", (24, 60)), ("export GH_KEY=ghp_{}", _ALNUM, (36, 36)), ("key: sk-{}", _ALNUM, (32, 48)),
    ("xoxb-{} posts to the channel", string.digits + "-" + _ALNUM, (30, 50)), ("login with {} please", _ALNUM, (16, 40)),
    ("client credential '{}'", _ALNUM + "+/", (24, 64)), ("eyJ{} was sent", _ALNUM + "_-", (40, 120)), ("the key is {}", _ALNUM, (20, 44)),
    ("AccountKey={}", _ALNUM + "+/", (44, 88)), ("ssh-rsa {}", _ALNUM + "+/", (60, 200)), ("pwd={}", _ALNUM + "_-", (12, 24)),
    ("https://user:{}@example.org", _ALNUM, (12, 30)), ("{}", _ALNUM, (24, 40)), ("PRIVATE {}", _ALNUM + "+/", (32, 64)),
]
_HARMLESS = [
    ("see report_{}_final-version", string.digits, (4, 8)), ("commit {} on main", _HEX, (12, 20)), ("build-{}-release", string.digits, (2, 6)),
    ("part number AB-{}-XL", string.digits, (6, 10)), ("/images/2021/photo_{}", string.digits, (3, 6)), ("isbn-{}", string.digits + "-", (10, 13)),
    ("version-{}-beta-linux", string.digits + "-", (3, 6)), ("on 2023-04-{}T10:00", string.digits, (2, 2)), ("page-{}-of-many", string.digits, (1, 3)),
    ("www/example/org/item{}/show", string.digits, (1, 6)), ("mid{}century-houses", string.digits, (1, 2)), ("flight-LH{}-delayed", string.digits, (3, 4)),
    ("schoolyear{}/{}term", string.digits, (2, 4)), ("the {}th-century-style", string.digits, (1, 2)), ("seed_{}_run_of_tests", string.digits, (1, 5)),
]
_WORDS = "the of and in on with for under great small house river then they value note ein und der les que por".split()
#: Long words are made of these.
_PARTS = """inter nation al re spons ibil ity ities tion ing ment ness able ly er ed un der ver ge be ein schaft keit lich ung heit
    ach tung strass en bahn wirt kraft werk zeug con tra pro duc to des arrollo miento aci on mente dad que les eur aux elle ique oir
    comp uter graph ics micro bio logy photo synth esis under stand know ledge straight for ward th at an is ou or re st sh wh nd ti
    data base file name config ura time stamp user account down load report month archive custom export private storage public get set""".split()


def _made_up_word(rng: np.random.Generator) -> str:
    parts = [_PARTS[i] for i in rng.integers(0, len(_PARTS), rng.integers(2, 8))]
    case = rng.random()
    if case < 0.1:  # as in names of program code
        return parts[0] + "".join(p.capitalize() for p in parts[1:])
    word = "".join(parts)
    return word.upper() if case < 0.25 else word.capitalize() if case < 0.45 else word


def _made_up_name(rng: np.random.Generator, most: int) -> str:
    """Words and numbers joined as in names and paths."""
    kinds = rng.random(rng.integers(2, most))
    parts = [_made_up_word(rng) if k < 0.3 else str(rng.integers(1, 5000)) if k < 0.45 else str(rng.choice(_WORDS)) for k in kinds]
    return "-_//"[rng.integers(4)].join(parts)


def labelled_findings(n: int, seed: int = 5) -> list[tuple[str, int, int, int]]:
    """`n` made-up findings: text, start, end, and 1 for a secret or 0."""
    rng = np.random.default_rng(seed)
    out = []
    while len(out) < n:
        label, kind = int(rng.random() < 0.5), rng.random()
        forms = _SECRET if label else _HARMLESS
        form, letters, (least, most) = forms[rng.integers(len(forms))]
        if label and kind < 0.15:  # keys of letters alone
            letters = string.ascii_letters
        value = "".join(rng.choice(list(letters), rng.integers(least, most + 1)))
        if label and rng.random() < 0.15:
            form = "https://storage.example.com/" + _made_up_name(rng, 20) + "/{}"
        if not label and kind < 0.7:
            form, value = "{}", _made_up_word(rng) if kind < 0.35 else _made_up_name(rng, 24)
        before, after = (" ".join(_made_up_word(rng) if rng.random() < 0.15 else str(rng.choice(_WORDS)) for _ in range(rng.integers(0, 8)))
                         for _ in range(2))
        start = len(before) + 1 + (form.index("{}") if label else 0)
        filled = form.replace("{}", value)
        out.append((f"{before} {filled} {after}", start, start + len(value if label else filled), label))
    return out


def labelled_windows(findings: list[tuple[str, int, int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """All windows of the findings' texts, and 1 for those that show a secret. Those that show only a bit of one are left out."""
    windows, labels = [], []
    for text, start, end, label in findings:
        for a, b in candidates(text):
            for at in range(a, b, STEP):
                shown = min(end, b, at + AFTER) - max(start, a, at - BEFORE) if label else 0
                if shown <= 0 or shown >= LEAST:
                    windows.append(window(text, a, b, at))
                    labels.append(float(shown > 0))
    return np.stack(windows), np.array(labels)


@dataclass
class Network:
    """Embedding, one convolution, the maximum of each filter over all places, and a logistic output."""

    embed: np.ndarray
    filters: np.ndarray  # (width * channels) x filters
    shift: np.ndarray
    out: np.ndarray
    scale: np.ndarray  # slope and offset of the calibration
    threshold: float = 0.5

    WIDTH = 5

    @classmethod
    def start(cls, channels: int = 12, filters: int = 32) -> "Network":
        rng = np.random.default_rng(1)
        return cls(rng.normal(0, 0.3, (2 * _ALPHABET, channels)), rng.normal(0, 0.15, (cls.WIDTH * channels, filters)),
                   np.zeros(filters), np.append(rng.normal(0, 0.2, filters), 0.0), np.array([1.0, 0.0]))

    def _forward(self, windows: np.ndarray) -> tuple[np.ndarray, ...]:
        n = windows.shape[1] - self.WIDTH + 1
        spots = np.stack([windows[:, j:j + n] for j in range(self.WIDTH)], axis=2)
        seen = self.embed[spots].reshape(len(windows), n, -1)
        made = seen @ self.filters + self.shift
        where = made.argmax(axis=1)
        top = np.maximum(np.take_along_axis(made, where[:, None], 1)[:, 0], 0)
        return spots, seen, where, top, top @ self.out[:-1] + self.out[-1]

    def fit(self, windows: np.ndarray, labels: np.ndarray, rounds: int = 12, rate: float = 0.01, batch: int = 128) -> "Network":
        rng, weights = np.random.default_rng(2), (self.embed, self.filters, self.shift, self.out)
        first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
        for _ in range(rounds):
            order = rng.permutation(len(labels))
            for i in range(0, len(order), batch):
                rows = order[i:i + batch]
                spots, seen, where, top, odds = self._forward(windows[rows])
                slope = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - labels[rows]) / len(rows)
                to_top = slope[:, None] * self.out[:-1] * (top > 0)
                patch = seen[np.arange(len(rows))[:, None], where]  # row x filter x inputs
                to_seen = to_top[:, :, None] * self.filters.T
                embed = np.zeros_like(self.embed)
                np.add.at(embed, spots[np.arange(len(rows))[:, None], where].ravel(), to_seen.reshape(-1, self.embed.shape[1]))
                slopes = (embed, np.einsum("rf,rfc->cf", to_top, patch), to_top.sum(axis=0), np.append(slope @ top, slope.sum()))
                step += 1
                for w, g, a, b in zip(weights, slopes, first, second, strict=True):
                    a += 0.1 * (g - a)
                    b += 0.01 * (g * g - b)
                    w -= rate * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.99**step)) + 1e-8)
        return self

    def calibrate(self, windows: np.ndarray, labels: np.ndarray) -> "Network":
        """Fit the output to the held-out labels."""
        odds, (a, b) = self._odds(windows), (1.0, 0.0)
        for _ in range(300):
            miss = 1 / (1 + np.exp(-np.clip(a * odds + b, -30, 30))) - labels
            a, b = a - 0.05 * (miss * odds).mean(), b - 0.05 * miss.mean()
        self.scale[:] = a, b
        return self

    def _odds(self, windows: np.ndarray, batch: int = 128) -> np.ndarray:
        """The output of `_forward` alone, in single precision."""
        embed, filters, shift = (w.astype(np.float32) for w in (self.embed, self.filters, self.shift))
        out, channels = [np.zeros(0)], embed.shape[1]
        for i in range(0, len(windows), batch):
            seen = embed[windows[i:i + batch]].reshape(len(windows[i:i + batch]), -1)
            spots = np.lib.stride_tricks.sliding_window_view(seen, len(filters), axis=1)[:, ::channels]
            made = (spots.reshape(-1, len(filters)) @ filters).reshape(len(seen), -1, len(shift))
            out.append(np.maximum(made.max(axis=1) + shift, 0) @ self.out[:-1] + self.out[-1])
        return np.concatenate(out)

    def probability(self, windows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale[0] * self._odds(windows) + self.scale[1], -30, 30)))


def highest_scores(places: list[tuple[str, int, int]], network: Network) -> np.ndarray:
    """The highest probability of a secret in any window of each candidate (text, start, end)."""
    out = np.zeros(len(places))
    windows = ((i, at) for i, (_, start, end) in enumerate(places) for at in range(start, end, STEP))
    while some := list(itertools.islice(windows, 4096)):
        np.maximum.at(out, [i for i, _ in some], network.probability(np.stack([window(*places[i], at) for i, at in some])))
    return out


def finding_scores(findings: list[tuple[str, int, int, int]], network: Network) -> np.ndarray:
    """The highest score in the place of each labelled finding; 0, a miss, if no candidate lies there."""
    places = [(i, text, a, b) for i, (text, start, end, _) in enumerate(findings) for a, b in candidates(text) if a < end and start < b]
    out = np.zeros(len(findings))
    np.maximum.at(out, [p[0] for p in places], highest_scores([p[1:] for p in places], network))
    return out


@functools.cache
def trained_network(findings: int = 4000, recall: float = RECALL) -> Network:
    """Trained on three quarters of the labelled findings and calibrated on the rest.

    The threshold is the highest that keeps `recall` of the secrets in that rest.
    """
    rows = labelled_findings(findings)
    cut = findings * 3 // 4
    network = Network.start().fit(*labelled_windows(rows[:cut])).calibrate(*labelled_windows(rows[cut:]))
    real = np.sort(finding_scores([r for r in rows[cut:] if r[3]], network))
    network.threshold = float(real[int((1 - recall) * len(real))])
    return network


def find_secrets(texts: list[str], network: Network) -> list[list[Span]]:
    """Spans of each text, ordered by start and kind. The patterns' spans all stay."""
    found = [by_patterns(text) for text in texts]
    places = [(i, a, b) for i, text in enumerate(texts) for a, b in candidates(text) if apart_from(found[i], a, b)]
    scores = highest_scores([(texts[i], a, b) for i, a, b in places], network)
    for (i, a, b), score in zip(places, scores, strict=True):
        if score >= network.threshold:
            found[i].append(("other", a, b, False))
    return [sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]))) for spans in found]


def secret_spans(docs: DataFrame) -> DataFrame:
    """`docs` with `spans`, the secrets in each whole text. Null and empty texts have none."""
    network = trained_network()
    return with_spans(docs, lambda texts: find_secrets(texts, network))


def value_only(text: str, span: Span) -> Span:
    """A named secret without its name."""
    kind, start, end, pattern = span
    return (kind, _assign.match(text, start).start(1), end, pattern) if kind == "assign" else span


def without_secrets(docs: DataFrame, label: str = "[secret]") -> DataFrame:
    """`docs` with each secret in `text` replaced by `label`; names of secrets and texts without any stay as they are."""
    network, names = trained_network(), docs.columns

    def run(batch: pa.RecordBatch) -> dict:
        texts = batch["text"].to_pylist()
        found = find_secrets([t or "" for t in texts], network)
        clean = [redacted(t, [value_only(t, span) for span in spans], label) if spans else t for t, spans in zip(texts, found, strict=True)]
        return {**{c: batch[c] for c in names}, "text": pa.array(clean, pa.string())}

    return map_batches(docs, run, ", ".join(f"`{name}` {kind}" for name, kind in docs.dtypes), names)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents: counts of what patterns find, and the list of all spans."""
    found = secret_spans(read(spark, folder, "documents").select("doc_id", "text")).drop("text")
    return found.select("doc_id", *(count_of(kind).alias(f"n_{kind}") for kind in KINDS[:3]),
                        F.sha2(listed(of_patterns()), 256).alias("base_sha256"), listed("spans").alias("spans"))
