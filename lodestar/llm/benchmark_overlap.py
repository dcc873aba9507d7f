"""Benchmark decontamination with a generalised suffix automaton.

The automaton holds every run of words of the benchmark items.  A document's
words are streamed through it once, which yields at each word the longest run
ending there that some item contains.  Runs of at least ``width`` words are hits;
an item of fewer words is hit when it occurs whole."""

from __future__ import annotations

import re
from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .rows import WORD_BYTES, derive, quoted, word_list

ITEM_WORDS = 200_000    # words of benchmark text per automaton


class ItemAutomaton:
    """Suffix automaton over the word lists of several items."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], width: int):
        self.width = width
        self.step, self.link, self.length = [{}], [-1], [0]
        for _, words in items:
            state = 0
            for word in words:
                state = self._extend(state, word)
        self.names = [name for name, _ in items]
        self._mark(items)

    def _state(self, length: int, step: dict, link: int) -> int:
        self.step.append(step)
        self.link.append(link)
        self.length.append(length)
        return len(self.step) - 1

    def _extend(self, last: int, word: bytes) -> int:
        known = self.step[last].get(word)
        if known is not None:
            return self._exact(last, word, known)
        new = self._state(self.length[last] + 1, {}, 0)
        while last != -1 and word not in self.step[last]:
            self.step[last][word] = new
            last = self.link[last]
        if last != -1:
            self.link[new] = self._exact(last, word, self.step[last][word])
        return new

    def _exact(self, source: int, word: bytes, target: int) -> int:
        """The state of exactly ``source``'s longest run plus ``word``, split off
        ``target`` where that also stands for longer runs."""
        if self.length[target] == self.length[source] + 1:
            return target
        part = self._state(self.length[source] + 1, dict(self.step[target]), self.link[target])
        self.link[target] = part
        while source != -1 and self.step[source].get(word) == target:
            self.step[source][word] = part
            source = self.link[source]
        return part

    def _mark(self, items) -> None:
        """Note at the state of each window (width and shorter whole items) its items,
        and for every state the nearest marked state on its way to the root."""
        self.windows: dict[int, dict[int, set[int]]] = defaultdict(lambda: defaultdict(set))
        for k, (_, words) in enumerate(items):
            size, state = min(self.width, len(words)), 0
            for i, word in enumerate(words, 1):
                state = self.step[state][word]
                if i >= size:
                    at = state
                    while self.length[self.link[at]] >= size:
                        at = self.link[at]
                    self.windows[at][size].add(k)
        self.windows = {at: dict(sizes) for at, sizes in self.windows.items()}
        self.near = [-1] * len(self.step)
        for state in sorted(range(1, len(self.step)), key=self.length.__getitem__):
            self.near[state] = state if state in self.windows else self.near[self.link[state]]

    def hits(self, words: list[bytes]) -> tuple[list[list[int]], set[int]]:
        """Disjoint word spans [start, end) inside window occurrences, and the items."""
        step, link, length, near = self.step, self.link, self.length, self.near
        spans: list[list[int]] = []
        seen: set[tuple[int, int]] = set()
        state = run = 0
        for i, word in enumerate(words, 1):
            to = step[state].get(word)
            while to is None and state:
                state = link[state]
                run = length[state]
                to = step[state].get(word)
            if to is None:
                continue
            state, run = to, run + 1
            at = near[state]
            while at > 0:
                for size in self.windows[at]:
                    if size <= run:
                        seen.add((at, size))
                        start = i - size
                        while spans and spans[-1][1] >= start:
                            start = min(start, spans.pop()[0])
                        spans.append([start, i])
                at = near[link[at]]
        return spans, {k for at, size in seen for k in self.windows[at][size]}


def automata(items: DataFrame, width: int, id_col: str, text_col: str) -> list:
    """Broadcast automata over all items, each over about ITEM_WORDS words, so that
    no worker holds more than one such block at a time."""
    texts = items.select(quoted(id_col).cast("string").alias("name"),
                         quoted(text_col).cast("binary").alias("text"))
    words = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + words // (6 * ITEM_WORDS)
    context = items.sparkSession.sparkContext
    return [context.broadcast(ItemAutomaton(
        [(r["name"], word_list(r["text"])) for r in
         texts.filter(F.pmod(F.xxhash64("name", "text"), F.lit(blocks)) == k).collect()], width))
        for k in range(blocks)]


def overlaps(docs: DataFrame, items: DataFrame, width: int = 10, text_col: str = "text",
             item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``docs`` with n_words, hit_spans (start and end word of each hit run, in turn)
    and hit_items (ids of the items hit, as sorted strings).

    Null and blank texts have no words and no hits; items without words hit nothing,
    items without an id hit but are not named.  Repeated rows get equal results."""
    found = docs.withColumns({"hit_spans": F.expr("array()").cast("array<bigint>"),
                              "hit_items": F.expr("array()").cast("array<string>")})
    for automaton in automata(items, width, item_id, item_text):
        def make(shared=automaton):
            matcher = shared.value

            def work(texts, spans, names):
                n_words = []
                for i, text in enumerate(texts):
                    words = word_list(text)
                    n_words.append(len(words))
                    hit, which = matcher.hits(words)
                    if hit:
                        spans[i] = joined(spans[i], hit)
                        names[i] = sorted({*names[i], *(matcher.names[k] for k in which)} - {None})
                return n_words, spans, names
            return work

        found = derive(found, [quoted(text_col).cast("binary"), F.col("hit_spans"), F.col("hit_items")],
                       {"n_words": "bigint", "hit_spans": "array<bigint>", "hit_items": "array<string>"}, make)
    return found


def joined(flat: list[int], more: list[list[int]]) -> list[int]:
    """Union of the spans in ``flat`` (start, end, start, ...) and ``more``, flat."""
    out: list[int] = []
    for start, end in sorted([*zip(flat[::2], flat[1::2]), *map(tuple, more)]):
        if out and start <= out[-1]:
            out[-1] = max(out[-1], end)
        else:
            out += [start, end]
    return out


def cut_words(text: bytes, spans: list[int]) -> bytes:
    """``text`` without its words in ``spans`` and what stands between them."""
    places = [m.span() for m in re.finditer(rb"\S+", text.translate(WORD_BYTES))]
    kept, at = [], 0
    for start, end in zip(spans[::2], spans[1::2]):
        kept.append(text[at:places[start][0]])
        at = places[end - 1][1]
    return b"".join([*kept, text[at:]])


def decontaminated(docs: DataFrame, items: DataFrame, width: int = 10, coverage: float = 0.5,
                   text_col: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``docs`` without benchmark passages, in the same columns.

    Runs of ``width`` or more words shared with an item are cut from the text; a
    document of which more than the share ``coverage`` is hit goes as a whole.
    Documents without a hit, null texts among them, stay as they are."""
    left = docs.withColumns({"__text": quoted(text_col).cast("binary"), "__hit": F.lit(0).cast("bigint")})
    for automaton in automata(items, width, item_id, item_text):
        def make(shared=automaton):
            matcher = shared.value

            def work(texts, hits):
                n_words = []
                for i, text in enumerate(texts):
                    words = word_list(text)
                    n_words.append(len(words) + hits[i])
                    while spans := matcher.hits(words)[0]:    # what a cut joins is read again
                        hits[i] += sum(end - start for start, end in spans)
                        texts[i] = cut_words(texts[i], joined([], spans))
                        words = word_list(texts[i])
                return texts, hits, n_words
            return work

        left = derive(left, [F.col("__text"), F.col("__hit")],
                      {"__text": "binary", "__hit": "bigint", "__words": "bigint"}, make)
    return left.filter(F.col("__hit") <= coverage * F.col("__words")).withColumn(
        text_col, F.when(F.col("__hit") > 0, F.col("__text").cast("string")).otherwise(quoted(text_col))
    ).select(*map(quoted, docs.columns))
