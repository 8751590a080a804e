"""Benchmark leaks: word windows of test items that occur in training texts.

A generalised suffix automaton of the items' words runs along each document. After every word
it knows the longest stretch ending there that any item has, and so which windows end there.
"""

from __future__ import annotations

from array import array
from dataclasses import dataclass
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from furrow.llm.batches import texts, with_results
from furrow.workspace import materialize

#: Lower-cases A-Z and turns all other ASCII but 0-9 and a-z into blanks.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))

#: Bytes of item texts in one automaton, which takes some forty times as much memory; more items make further passes.
ITEM_BYTES = 2 << 20
#: Passes in one stage, whose automata are in memory together.
PASSES = 3

LEAK = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("spans", T.ArrayType(T.IntegerType())),
        T.StructField("items", T.ArrayType(T.StringType())),
    ]
)


def words(data: bytes | None) -> list[bytes]:
    return data.translate(FOLD).split() if data else []


class WindowAutomaton:
    """Suffix automaton of several word sequences that reports their windows.

    While it is built, ``next``, ``link`` and ``length`` hold the usual transitions, suffix links and
    longest lengths. ``packed`` is what a search needs of it, as plain arrays and dictionaries, a fraction of the size.
    """

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int):
        self.vocabulary: dict[bytes, int] = {}
        self.next, self.link, self.length = [{}], [-1], [0]
        coded = [(name, [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in item]) for name, item in items if item]
        for _, item in coded:
            last = 0
            for word in item:
                last = self._extend(last, word)
        self.shortest = min([window, *(len(item) for _, item in coded)])
        self.windows = self._windows(coded, window)

    def _windows(self, coded: list[tuple[str, list[int]]], window: int) -> dict[int, tuple]:
        """For states, (length, items) of the item windows that end every match there."""
        found: dict[int, dict[int, set[str]]] = {}
        for name, item in coded:
            size = min(window, len(item))
            state = 0
            for i, word in enumerate(item):
                state = self.next[state][word]  # an item is in the automaton from its first word on
                if i + 1 >= size:
                    at = state
                    while self.length[self.link[at]] >= size:
                        at = self.link[at]
                    found.setdefault(at, {}).setdefault(size, set()).add(name)
        windows: dict[int, tuple] = {}
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            own = tuple((size, tuple(names)) for size, names in found.get(state, {}).items())
            if every := windows.get(self.link[state], ()) + own:
                windows[state] = every
        return windows

    def _add(self, length: int, following: dict, link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, parent: int, word: int) -> int:
        """The state for ``parent``'s longest string and ``word``, of that length alone."""
        old = self.next[parent][word]
        if self.length[old] == self.length[parent] + 1:
            return old
        copy = self._add(self.length[parent] + 1, dict(self.next[old]), self.link[old])
        self.link[old] = copy
        while parent >= 0 and self.next[parent].get(word) == old:
            self.next[parent][word] = copy
            parent = self.link[parent]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._add(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def packed(self) -> dict:
        """One following word of each state in arrays, the others in one dictionary, and everything else that ``WindowSearch`` takes."""
        first = [next(iter(n.items()), (0, 0)) for n in self.next]
        word, to = (array("i", x) for x in zip(*first))
        more = {state << 32 | w: t for state, n in enumerate(self.next) if len(n) > 1 for w, t in n.items() if w != word[state]}
        return {
            "vocabulary": self.vocabulary,
            "word": word,
            "to": to,
            "more": more,
            "link": array("i", self.link),
            "length": array("i", self.length),
            "windows": self.windows,
            "shortest": self.shortest,
        }


@dataclass
class WindowSearch:
    """Finds the windows of a packed automaton in texts."""

    vocabulary: dict[bytes, int]
    word: array
    to: array
    more: dict[int, int]
    link: array
    length: array
    windows: dict[int, tuple]
    shortest: int

    def follow(self, state: int, word: int) -> int:
        """The state after one more word; 0 if there is none."""
        return self.to[state] if self.word[state] == word else self.more.get(state << 32 | word, 0)

    def search(self, text: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Word spans (end exclusive, merged) covered by item windows, and the items they come from."""
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        if len(text) < self.shortest:
            return spans, items
        codes = np.fromiter(map(self.vocabulary.get, text, repeat(0)), np.int32, len(text))
        gaps = np.flatnonzero(np.concatenate(([0], codes, [0])) == 0)
        for k in np.flatnonzero(np.diff(gaps) > self.shortest):
            start, end = int(gaps[k]), int(gaps[k + 1]) - 1
            state = matched = 0
            for i, word in enumerate(codes[start:end].tolist(), start + 1):
                following = self.follow(state, word)
                while state and not following:
                    state = self.link[state]
                    matched = self.length[state]
                    following = self.follow(state, word)
                state, matched = following, matched + 1 if following else 0
                if matched >= self.shortest:
                    for size, names in self.windows.get(state, ()):
                        if size <= matched:
                            items.update(names)
                            while spans and spans[-1][0] >= i - size:
                                spans.pop()
                            if spans and spans[-1][1] >= i - size:
                                spans[-1] = (spans[-1][0], i)
                            else:
                                spans.append((i - size, i))
        return spans, items


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def find_leaks(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text", window: int = 10) -> DataFrame:
    """``docs`` with a struct ``leak``: word count, leaked word spans (start, end, ...) and item ids.

    A window is ``window`` consecutive words of an item, or all words of a shorter one. Items lie
    in hashed groups of about ``ITEM_BYTES``; each is sent to the tasks as one automaton and makes one
    more pass. After every ``PASSES`` of them the documents are written, so that memory does not grow with
    the items; time does. Null and empty texts have no words and no leaks; items without words match
    nothing, and a null item id reads as "null". Very long texts are searched whole.
    """
    named = items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("null")).alias("name"), F.col(item_text).alias("body"))
    total = named.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    groups = 1 + total // ITEM_BYTES
    sent = docs.sparkSession.sparkContext.broadcast
    for group in range(groups):
        rows = named.where(F.pmod(F.xxhash64("name", "body"), F.lit(groups)) == group).collect()
        automaton = sent(WindowAutomaton([(r.name, words((r.body or "").encode())) for r in rows], window).packed())
        if group and group % PASSES == 0:
            docs = materialize(docs, "searched")

        def prepare(automaton=automaton, first=group == 0):
            finder = WindowSearch(**automaton.value)

            def compute(batch):
                earlier = [None] * batch.num_rows if first else batch.column("leak").to_pylist()
                out = []
                for data, before in zip(texts(batch, text), earlier):
                    found = words(data)
                    spans, names = finder.search(found)
                    if before:
                        flat = before["spans"]
                        spans = merged(spans + list(zip(flat[::2], flat[1::2])))
                        names |= set(before["items"])
                    out.append({"n_words": len(found), "spans": [x for s in spans for x in s], "items": sorted(names)})
                return [out]

            return compute

        docs = with_results(docs, text, prepare, [T.StructField("leak", LEAK)])
    return docs


def cut_words(data: bytes, spans: list[int]) -> str:
    """The text without the words of ``spans`` and what stands between them."""
    folded, out, at, n = data.translate(FOLD), [], 0, 0
    position = {}
    wanted = set(spans[::2]) | {e - 1 for e in spans[1::2]}
    while at < len(data):
        while at < len(data) and folded[at] == 32:
            at += 1
        end = folded.find(b" ", at)
        end = len(data) if end < 0 else end
        if n in wanted:
            position[n] = (at, end)
        n, at = n + 1, end
    kept = 0
    for start, end in zip(spans[::2], spans[1::2]):
        out.append(data[kept : position[start][0]])
        kept = position[end - 1][1]
    return b"".join([*out, data[kept:]]).decode()


def decontaminate(docs: DataFrame, items: DataFrame, text: str = "text", max_share: float = 0.1, window: int = 10, **columns) -> DataFrame:
    """Documents without benchmark passages, with the columns of ``docs``.

    A document of which more than ``max_share`` of the words leaked is dropped; from others the
    leaked spans are cut. With ``max_share`` 0 every document with a leak is dropped.
    """
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(text).alias("body"))
    found = find_leaks(packed, items, "body", window=window, **columns)
    hit = F.aggregate("leak.spans", F.lit(0), lambda a, x: x - a)  # ends less starts
    kept = found.where(hit <= F.col("leak.n_words") * F.lit(float(max_share)))
    if max_share > 0:
        def prepare():
            def compute(batch):
                leaks = batch.column("leak").to_pylist()
                return [[cut_words(t, k["spans"]) if k["spans"] else t and t.decode() for t, k in zip(texts(batch, "body"), leaks)]]

            return compute

        kept = with_results(kept, "body", prepare, [T.StructField("body", T.StringType())])
        return kept.select(*[F.col("body").alias(c) if c == text else F.col(f"row.`{c}`") for c in docs.columns])
    return kept.select("row.*")
