"""Personal data in texts: strict patterns, and a skip-chain random field for what they miss.

The patterns find e-mail addresses, IP addresses, card and phone numbers. A conditional
random field then labels looser pieces of the same text (runs of digits, words with an at sign, and
names from the addresses found) with one of these kinds or none. Neighbours and distant pieces of similar
content share potentials, and loopy message passing makes repeated pieces agree on one label.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from furrow.llm.batches import hashed_sample, texts, with_results

KINDS = ("email", "ip", "card", "phone")
LABELS = ("none", *KINDS)
#: Kinds of the spans that the random field adds.
MENTIONS = tuple(f"{kind}_mention" for kind in KINDS)
#: Yes-or-no features of a piece.
FORMS = 8

HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NUMBER = re.compile(r"(?<![\w+])\+?[0-9](?:[ ().-]{0,2}[0-9]){6,}+(?!\w)")
WORD = re.compile(r"\S+")

Span = tuple[int, int, str]


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def emails(text: str) -> list[Span]:
    """Works back from each at sign, so that long runs without one cost nothing."""
    spans, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and (text[start - 1].isascii() and (text[start - 1].isalnum() or text[start - 1] in "._%+-")):
            start -= 1
        host = HOST.match(text, at + 1) if start < at else None
        free = host.end() if host else at + 1
        if host:
            spans.append((start, host.end(), "email"))
        at = text.find("@", free)
    return spans


def patterns(text: str) -> list[Span]:
    """Spans of all four kinds, by start and then kind; within a kind they do not overlap."""
    spans = emails(text)
    for m in ADDRESS.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")):
            spans.append((*m.span(), "ip"))
    for m in CARD.finditer(text):
        digits = re.sub("[^0-9]", "", m[0])
        if 14 <= len(digits) <= 19 and luhn(digits):
            spans.append((*m.span(), "card"))
    for m in PHONE.finditer(text):
        if 10 <= sum(map(str.isdigit, m[0])) <= 15:
            spans.append((*m.span(), "phone"))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


@dataclass
class Field:
    """Pieces of one text: ``spans``, the label ``found`` for each (0: none), ``forms`` and ``edges`` (i, j, distant)."""

    spans: list[tuple[int, int]]
    found: np.ndarray
    forms: np.ndarray
    edges: np.ndarray


def content(piece: str) -> str:
    """What makes two pieces similar: the last nine digits of a number, else the letters and digits in lower case."""
    digits = re.sub("[^0-9]", "", piece)
    return digits[-9:] if 2 * len(digits) > len(piece) else re.sub(r"\W", "", piece.lower())


def form(piece: str) -> list[int]:
    """Yes-or-no features that a piece shares with those of its kind which a pattern rejects, say for a missing plus sign."""
    digits = sum(map(str.isdigit, piece))
    parted = re.search("[0-9][^0-9]+[0-9]", piece) is not None
    return [1, "@" in piece, piece.count(".") == 3, digits == 0, digits < 10, 10 <= digits <= 13, 14 <= digits <= 19, parted]


def build_field(text: str, base: list[Span]) -> Field:
    """The found spans and looser pieces: numbers of seven digits or more, words with an at sign, and names from addresses found.

    Neighbours are joined if they stand close, and each piece with the one before of similar content.
    """
    names = {content(text[s:e].split("@")[0]) for s, e, kind in base if kind == "email"}
    covered: list[tuple[int, int, int]] = []
    for start, end, kind in base:
        if covered and start < covered[-1][1]:
            covered[-1] = (covered[-1][0], max(end, covered[-1][1]), covered[-1][2])
        else:
            covered.append((start, end, LABELS.index(kind)))
    starts = [s for s, *_ in covered]

    def is_free(start: int, end: int) -> bool:
        k = bisect_right(starts, end - 1) - 1
        return k < 0 or covered[k][1] <= start

    loose = [m.span() for m in NUMBER.finditer(text) if is_free(*m.span())]
    taken = {s for s, _ in loose}
    for m in WORD.finditer(text) if names or "@" in text else ():
        word = m[0].strip(".,;:!?()[]\"'")
        start = m.start() + m[0].find(word)
        if word and start not in taken and ("@" in word or len(word) > 4 and names and content(word) in names) and is_free(start, start + len(word)):
            loose.append((start, start + len(word)))
    pieces = sorted(covered + [(s, e, 0) for s, e in loose])
    forms, edges, last = [], [], {}
    for i, (start, end, _) in enumerate(pieces):
        body = text[start:end]
        forms.append(form(body))
        key = content(body.split("@")[0])
        if key in last:
            edges.append((last[key], i, 1))
        if i and start - pieces[i - 1][1] < 20 and last.get(key) != i - 1:
            edges.append((i - 1, i, 0))
        last[key] = i
    return Field([p[:2] for p in pieces], np.array([p[2] for p in pieces], int), np.array(forms, float).reshape(-1, FORMS), np.array(edges, int).reshape(-1, 3))


@dataclass
class Weights:
    """``forms`` has a row for each yes-or-no feature and a column for each label; ``pull`` is how much near and distant pieces want to agree."""

    forms: np.ndarray
    pull: np.ndarray


def beliefs(field: Field, weights: Weights, rounds: int = 20) -> np.ndarray:
    """The probability of every label for each piece, by loopy sum-product; what patterns found is held fast."""
    own = field.forms @ weights.forms
    known = field.found > 0
    own[known] = np.where(np.arange(len(LABELS)) == field.found[known, None], 0.0, -50.0)
    source = np.concatenate((field.edges[:, 0], field.edges[:, 1]))
    target = np.concatenate((field.edges[:, 1], field.edges[:, 0]))
    back = np.roll(np.arange(len(source)), len(field.edges))  # the same edge the other way
    pull = np.tile(np.expm1(weights.pull[field.edges[:, 2]]), 2)[:, None]
    sent = np.zeros((len(source), len(LABELS)))

    def totals() -> np.ndarray:
        total = own.copy()
        np.add.at(total, target, sent)
        return total

    for _ in range(rounds if len(source) else 0):
        view = totals()[source] - sent[back]
        view = np.exp(view - view.max(axis=1, keepdims=True))
        new = np.log(view.sum(axis=1, keepdims=True) + pull * view)
        new -= new.mean(axis=1, keepdims=True)
        settled = np.abs(new - sent).max() < 1e-6
        sent = new if settled else (new + sent) / 2
        if settled:
            break
    total = totals()
    total = np.exp(total - total.max(axis=1, keepdims=True))
    return total / total.sum(axis=1, keepdims=True)


def mentions(text: str, base: list[Span], weights: Weights, least: float = 0.8) -> list[Span]:
    """Pieces that no pattern found but to which the field gives a personal label with probability ``least`` or more."""
    field = build_field(text, base)
    if field.found.all():
        return []
    likely = beliefs(field, weights)
    best = likely[:, 1:].argmax(axis=1)
    some = np.flatnonzero((field.found == 0) & (likely[np.arange(len(best)), best + 1] >= least))
    return [(*field.spans[i], MENTIONS[best[i]]) for i in some]


def _has_marks(text: str):
    return F.col(text).rlike("[0-9@]")


def observed(field: Field) -> np.ndarray:
    """For each piece its form, how many near and how many distant neighbours have each label, and its own label."""
    around = np.zeros((len(field.found), 2, len(LABELS)), int)
    for i, j, distant in field.edges.tolist():
        around[i, distant, field.found[j]] += 1
        around[j, distant, field.found[i]] += 1
    return np.column_stack([field.forms.astype(int), around.reshape(-1, 2 * len(LABELS)), field.found])


def fit(rows: np.ndarray, counts: np.ndarray) -> Weights:
    """Weights that make ``rows`` (see ``observed``), which came ``counts`` times, likely: each label given its piece's form and neighbours.

    A ridge draws them to a prior in which similar pieces agree.
    """
    weights, prior = Weights(np.zeros((FORMS, len(LABELS))), np.array([0.2, 3.0])), np.array([0.2, 3.0])
    if not len(rows):
        weights.forms[0, 0] = 3.0
        return weights
    forms, around, right = rows[:, :FORMS].astype(float), rows[:, FORMS:-1].reshape(len(rows), 2, -1), np.eye(len(LABELS))[rows[:, -1]]
    share, step = counts / counts.sum(), 1.0
    for _ in range(2000):
        score = forms @ weights.forms + np.einsum("d,ndk->nk", weights.pull, around)
        p = np.exp(score - score.max(axis=1, keepdims=True))
        off = (right - p / p.sum(axis=1, keepdims=True)) * share[:, None]
        weights.forms += step * (forms.T @ off - 1e-4 * weights.forms)
        weights.pull = np.maximum(weights.pull + step * (np.einsum("nk,ndk->d", off, around) - 1e-2 * (weights.pull - prior)), 0)  # neighbours never repel
    return weights


def train(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", sample: int = 2000) -> Weights:
    """Weights of the field, by pseudo-likelihood on about ``sample`` texts that hold digits or at signs.

    The patterns' finds are the labels. A piece that looks like them in all but what a pattern insists on is then
    likely to be of their kind, unless such pieces are mostly something else. Equal pieces are
    counted by Spark, so that only a small table of forms reaches the driver, however long the texts are.
    """
    chosen = hashed_sample(docs.where(_has_marks(text)).select(F.col(doc_id).alias("id")), "id", sample)
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("body")).join(F.broadcast(chosen.distinct()), "id")

    def prepare():
        def compute(batch):
            out = []
            for data in texts(batch, "body"):
                body = (data or b"").decode()
                seen = Counter(map(tuple, observed(build_field(body, patterns(body))).tolist()))
                out.append([[*row, n] for row, n in seen.items()])
            return [out]

        return compute

    kind = T.ArrayType(T.ArrayType(T.LongType()))
    each = with_results(rows, "body", prepare, [T.StructField("pieces", kind)]).select(F.explode("pieces").alias("p"))
    width = FORMS + 2 * len(LABELS) + 1
    counted = each.groupBy(F.slice("p", 1, width).alias("row")).agg(F.sum(F.get("p", F.lit(width))).alias("n")).toArrow().to_pylist()
    counted.sort(key=lambda r: r["row"])
    return fit(np.array([r["row"] for r in counted], int).reshape(-1, width), np.array([r["n"] for r in counted], float))


def find_personal_data(docs: DataFrame, weights: Weights, text: str = "text") -> DataFrame:
    """``docs`` with ``base`` (pattern spans) and ``added`` (mentions), arrays of ``kind:start:end`` in order.

    Positions count characters, ends exclusive. Null and empty texts have no spans; very long ones are read whole.
    """

    def prepare():
        def compute(batch):
            base, added = [], []
            for data in texts(batch, text):
                found, more = [], []
                if data and (b"@" in data or data.translate(None, b"0123456789") != data):
                    body = data.decode()
                    found = patterns(body)
                    more = mentions(body, found, weights)
                base.append([f"{k}:{s}:{e}" for s, e, k in found])
                added.append([f"{k}:{s}:{e}" for s, e, k in more])
            return [base, added]

        return compute

    strings = T.ArrayType(T.StringType())
    return with_results(docs, text, prepare, [T.StructField("base", strings), T.StructField("added", strings)])
