"""Finding benchmark items inside documents, small edits included.

The q-gram lemma: a text that holds an item of m characters with at most e
edits shares at least m + 1 - q (e + 1) of its q-grams, all on neighbouring
diagonals (text position minus item position). So the search counts shared
q-grams in overlapping bands of diagonals, keeps the bands that reach the bound,
and only there aligns item and text, on the diagonals that the edits can reach. The
filter misses nothing; the alignment decides. Short items say little, so they must
stand in the text as they are, between word borders.

Texts are compared in lower case with white space runs as one space.
"""

from __future__ import annotations

import math
import sys
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import materialize, quoted

Q = 8
FOUND = "array<struct<item_id:long,start:int,end:int,edits:int>>"


@lru_cache(1)
def folding() -> np.ndarray:
    """Every code point's lower case where that is one character; white space becomes a space."""
    table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    for i in range(sys.maxunicode + 1):
        ch = chr(i)
        low = ch.lower()
        table[i] = 32 if ch.isspace() else ord(low) if len(low) == 1 else i
    return table


def fold(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Folded code points and the place of each in the text."""
    c = folding()[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]
    keep = c != 32
    keep[:-1] |= keep[1:]  # of a run of spaces the last stays
    keep[:1] &= c[:1] != 32
    at = np.flatnonzero(keep)
    return c[at], at


def qgrams(c: np.ndarray, q: int = Q) -> np.ndarray:
    h = np.zeros(max(0, len(c) - q + 1), np.uint64)
    for j in range(q):
        h *= np.uint64(0x9E3779B97F4A7C15)
        h += c[j:j + len(h)]
    return h * np.uint64(0xD6E8FEB86659FD93)


def align(item: np.ndarray, text: np.ndarray, first: int, diagonals: int) -> tuple[int, int, int]:
    """The place (start, end) of the item with the fewest edits among the
    alignments that keep to ``diagonals`` neighbouring diagonals of the text from
    ``first`` on, and the number of edits."""
    at = np.arange(first, first + diagonals + len(item))
    # What lies outside the text equals nothing, and to skip it costs as much as to drop characters of the item.
    inside = (at >= 0) & (at < len(text))
    near = np.where(inside, text[at.clip(0, len(text) - 1)], np.uint32(0xFFFFFFFF))
    edit, place = 1 << 32, np.arange(diagonals)
    # One number holds cost and start, so the least cost brings its start along.
    best = place.astype(np.int64)
    for i, ch in enumerate(item):
        step = best + (near[i:i + diagonals] != ch) * edit
        step[:-1] = np.minimum(step[:-1], best[1:] + edit)
        best = np.minimum.accumulate(step - place * edit) + place * edit
    end = int((best >> 32).argmin())
    start, end_at = first + int(best[end] & 0xFFFFFFFF), first + end + len(item)
    return max(start, 0), min(end_at, len(text)), int(best[end] >> 32)


def _is_word(c: np.ndarray, i: int) -> bool:
    return 0 <= i < len(c) and chr(c[i]).isalnum()


def _between_borders(c: np.ndarray, start: int, end: int) -> bool:
    """Whether no word goes on across either end of a place."""
    return not (_is_word(c, start - 1) and _is_word(c, start) or _is_word(c, end - 1) and _is_word(c, end))


class ItemIndex:
    """The q-grams of a bounded set of items. Those under ``exact_below``
    characters may have no edits and must stand between word borders."""

    def __init__(self, items: list[tuple[int, str]], edit_rate: float, exact_below: int = 32):
        self.ids = [i for i, _ in items]
        self.items = [fold(t.strip())[0] for _, t in items]
        lengths = np.array([len(c) for c in self.items])
        # Where the rate would allow so many edits that no shared q-gram is sure, fewer are allowed.
        self.budget = np.minimum((lengths * edit_rate).astype(int), (lengths // Q - 1).clip(0))
        self.exact = lengths < exact_below
        self.budget[self.exact] = 0
        self.bound = lengths + 1 - Q * (self.budget + 1)
        # Items under q characters have no q-gram; they are looked for by their whole text, length by length.
        self.tiny: dict[int, dict[int, list[int]]] = {}
        for i in np.flatnonzero((lengths > 0) & (lengths < Q)):
            n = int(lengths[i])
            self.tiny.setdefault(n, {}).setdefault(int(qgrams(self.items[i], n)[0]), []).append(int(i))
        grams = [qgrams(c) for c in self.items]
        every = np.concatenate([*grams, np.zeros(0, np.uint64)])
        item = np.repeat(np.arange(len(items)), [len(g) for g in grams])
        place = np.concatenate([*(np.arange(len(g)) for g in grams), np.zeros(0, int)])
        order = np.argsort(every, kind="stable")
        self.item, self.place = item[order], place[order]
        self.grams, self.first = np.unique(every[order], return_index=True)
        self.many = np.diff(np.append(self.first, len(every)))
        self.seen = np.zeros(1 << 22, bool)
        self.seen[self.grams >> np.uint64(42)] = True

    def search(self, text: str) -> list[tuple[int, int, int, int]]:
        """(item id, start, end, edits) of every item in the text, at its best place."""
        c, at = fold(text)
        found = self._tiny_items(c)
        grams = qgrams(c)
        places = np.flatnonzero(self.seen[grams >> np.uint64(42)])
        if len(places) and len(self.grams):
            self._long_items(c, grams, places, found)
        return [(self.ids[i], int(at[s]), int(at[e - 1]) + 1, n) for i, (s, e, n) in sorted(found.items())]

    def _tiny_items(self, c: np.ndarray) -> dict[int, tuple[int, int, int]]:
        found: dict[int, tuple[int, int, int]] = {}
        for n, items in self.tiny.items():
            grams = qgrams(c, n)
            for start in np.flatnonzero(np.isin(grams, np.fromiter(items, np.uint64, len(items)))).tolist():
                for i in items[int(grams[start])]:
                    if i not in found and (c[start:start + n] == self.items[i]).all() and _between_borders(c, start, start + n):
                        found[i] = (start, start + n, 0)
        return found

    def _long_items(self, c: np.ndarray, grams: np.ndarray, places: np.ndarray,
                    found: dict[int, tuple[int, int, int]]) -> None:
        which = np.searchsorted(self.grams, grams[places]).clip(max=len(self.grams) - 1)
        real = self.grams[which] == grams[places]
        places, which = places[real], which[real]
        # A q-gram that stands in several places of the items counts for each.
        many = self.many[which]
        within = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        entry = np.repeat(self.first[which], many) + within
        item, diagonal = self.item[entry], np.repeat(places, many) - self.place[entry]
        width = self.budget[item] + 1
        band = (diagonal + 1_000_000_000) // width
        bands, counts = np.unique(np.concatenate([item << 40 | band, item << 40 | (band + 1)]), return_counts=True)
        items = bands >> 40
        for k in np.flatnonzero(counts >= self.bound[items]):
            i, budget = int(items[k]), int(self.budget[items[k]])
            if i in found and found[i][2] == 0:
                continue
            # A band is two widths of diagonals; edits can lead as far as the budget out of it.
            first = (int(bands[k] & ((1 << 40) - 1)) - 1) * (budget + 1) - 1_000_000_000 - budget
            start, end, edits = align(self.items[i], c, first, 4 * budget + 2)
            if edits <= budget and (i not in found or edits < found[i][2]):
                if not self.exact[i] or _between_borders(c, start, end):
                    found[i] = (start, end, edits)


def find_items(docs: DataFrame, items: DataFrame, edit_rate: float = 0.08, exact_below: int = 32,
               block_chars: int = 4_000_000) -> DataFrame:
    """All rows and columns of ``docs`` plus ``found``: the items (``item_id``,
    ``text``) that the text holds, each with its best place in characters and
    its edits, at most ``edit_rate`` of its length.

    Items go out to the executors in blocks of about ``block_chars``
    characters, one pass over the texts for each, so any number of items fits. Items
    under ``exact_below`` characters are found as they stand only, between word
    borders; blank and null ones are not looked for. Null and empty texts hold nothing;
    an existing ``found`` is replaced. Repeated rows count each."""
    usable = items.where(F.length(F.trim("text")) > 0).select("item_id", "text")
    blocks = max(1, math.ceil((usable.agg(F.sum(F.length("text"))).first()[0] or 0) / block_chars))
    kept = quoted(c for c in docs.columns if c.lower() != "found")
    for b in range(blocks):
        rows = usable.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b).orderBy("item_id", "text").collect()
        shared = docs.sparkSession.sparkContext.broadcast([(r["item_id"], r["text"]) for r in rows])
        found = _searcher(shared, edit_rate, exact_below)("text")
        if b:  # written in between, so that no task holds two blocks
            docs, found = materialize(docs, "searched"), F.concat("found", found)
        docs = docs.select(*kept, found.alias("found"))
    return docs


def _searcher(shared, edit_rate: float, exact_below: int):
    indexes: list[ItemIndex] = []

    @F.pandas_udf(FOUND)
    def search(texts: pd.Series) -> pd.Series:
        if not indexes:
            indexes.append(ItemIndex(shared.value, edit_rate, exact_below))
        names = ("item_id", "start", "end", "edits")
        return pd.Series([[dict(zip(names, hit)) for hit in indexes[0].search(t)] if t else [] for t in texts],
                         dtype=object)

    return search


def benchmark_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row per document and benchmark item found in it, for each row of
    ``docs``: repeated ones repeat, null and empty texts have none."""
    return find_items(docs.select("doc_id", "text"), items).select("doc_id", F.inline("found"))


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, those without text included."""
    return find_items(docs, items).where(F.size("found") == 0).drop("found")
