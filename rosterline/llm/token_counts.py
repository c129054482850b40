"""Token counts by finite-state transducers compiled from a tokenizer file.

A byte-level BPE tokenizer works in two steps, and each becomes a
deterministic transducer:

* The *boundary transducer* reads character classes and marks where words
  start. It has a dozen states, so a chunk of text is a map from entry state to
  exit state. Chunks of all texts advance side by side, the maps compose
  through a parallel prefix scan, and a second pass with known entry states
  writes the marks.
* The *word transducer* reads bytes. Its transitions carry the number of
  tokens by which a word's encoding grows (or shrinks) with that byte, so a
  word's count is the sum along its path. States are compiled when first
  reached.

The word transducer rests on a property of BPE: a split of a string is its
encoding exactly when each two neighbouring tokens are the encoding of their
concatenation. So the last token of every prefix is unique, and a state needs
only the places from which a longer token may still grow.
"""

from __future__ import annotations

import json
import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

# Character classes. The single letters are those that follow an apostrophe in
# English contractions: 's 't 'm 'd, 're, 've, 'll.
SPACE, BLANK, LETTER, NUMBER, OTHER, QUOTE, STMD, R, V, L, E, STOP = range(12)
# States: a fresh start, inside a run of letters / numbers / other characters,
# white-space runs (one or more long, last character a plain space or not), and
# an apostrophe that may open a contraction.
FRESH, IN_LETTERS, IN_NUMBERS, IN_OTHERS, ONE_SPACE, ONE_BLANK, SPACES, BLANKS, QUOTED, QUOTED_R, QUOTED_V, QUOTED_L = range(12)
HERE, BEFORE = 1, 2  # a word starts at this character; at the one before

LETTERS = {LETTER, STMD, R, V, L, E}


def _from_fresh(c: int) -> int:
    if c in LETTERS:
        return IN_LETTERS
    return {SPACE: ONE_SPACE, BLANK: ONE_BLANK, NUMBER: IN_NUMBERS, OTHER: IN_OTHERS, QUOTE: QUOTED}[c]


def _boundary_step(state: int, c: int) -> tuple[int, int]:
    """Next state and marks for the split pattern
    ``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``."""
    if c == STOP:
        return FRESH, HERE
    white = c in (SPACE, BLANK)
    if state in (ONE_SPACE, SPACES):
        if white:
            return (SPACES if c == SPACE else BLANKS), 0
        run = IN_LETTERS if c in LETTERS else IN_NUMBERS if c == NUMBER else IN_OTHERS
        return run, BEFORE if state == SPACES else 0
    if state in (ONE_BLANK, BLANKS):
        if white:
            return (SPACES if c == SPACE else BLANKS), 0
        return _from_fresh(c), HERE | (BEFORE if state == BLANKS else 0)
    if state == QUOTED:
        if c == STMD:
            return FRESH, 0
        if c in (R, V, L):
            return {R: QUOTED_R, V: QUOTED_V, L: QUOTED_L}[c], 0
        if c in (OTHER, QUOTE):
            return IN_OTHERS, 0
        return _from_fresh(c), HERE
    if (state, c) in ((QUOTED_R, E), (QUOTED_V, E), (QUOTED_L, L)):
        return FRESH, 0
    if state in (QUOTED_R, QUOTED_V, QUOTED_L):
        after, marks = _boundary_step(IN_LETTERS, c)
        return after, marks | BEFORE
    goes_on = (state == IN_LETTERS and c in LETTERS or state == IN_NUMBERS and c == NUMBER
               or state == IN_OTHERS and c in (OTHER, QUOTE))
    return (state, 0) if goes_on else (_from_fresh(c), HERE)


NEXT = np.array([[_boundary_step(s, c)[0] for c in range(12)] for s in range(12)], np.uint8)
MARKS = np.array([[_boundary_step(s, c)[1] for c in range(12)] for s in range(12)], np.uint8)


@lru_cache(1)
def character_classes() -> np.ndarray:
    """The class of every code point."""
    of = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for i in range(sys.maxunicode + 1):
        kind = unicodedata.category(chr(i))[0]
        if kind in "LNZ":
            of[i] = {"L": LETTER, "N": NUMBER, "Z": BLANK}[kind]
    of[[*range(9, 14), 0x85]] = BLANK
    for chars, c in ((" ", SPACE), ("'", QUOTE), ("stmd", STMD), ("r", R), ("v", V), ("l", L), ("e", E)):
        of[[ord(x) for x in chars]] = c
    return of


def word_starts(classes: np.ndarray, chunk: int = 512) -> np.ndarray:
    """Positions at which words start. The first class must be STOP."""
    n = len(classes)
    rows = -(-n // chunk)
    steps = np.full((rows, chunk), STOP, np.uint8)
    steps.reshape(-1)[:n] = classes
    steps = np.ascontiguousarray(steps.T)
    # Each chunk's map from entry state to exit state.
    flat, maps = NEXT.reshape(-1), np.tile(np.arange(12, dtype=np.uint8), (rows, 1))
    for column in steps:
        maps = flat[maps.astype(np.intp) * 12 + column[:, None]]
    # Prefix scan: maps[i] becomes the map of everything up to chunk i.
    reach = 1
    while reach < rows:
        maps[reach:] = np.take_along_axis(maps[reach:], maps[:-reach].astype(np.intp), 1)
        reach *= 2
    state = np.concatenate([[FRESH], maps[:-1, FRESH]]).astype(np.intp)
    marks, at = np.empty_like(steps), MARKS.reshape(-1)
    for i, column in enumerate(steps):
        now = state * 12 + column
        marks[i], state = at[now], flat[now].astype(np.intp)
    marks = marks.T.reshape(-1)[:n]
    start = (marks & HERE).astype(bool)
    start[:-1] |= (marks[1:] & BEFORE).astype(bool)
    return np.flatnonzero(start)


class WordTransducer(dict):
    """Token counts of words: a mapping from a word to its count, worked out
    on first use.

    ``max_states`` and ``max_words`` bound the memory: a full table is dropped
    and compiled again as needed, which changes no count."""

    def __init__(self, path: str, max_states: int = 400_000, max_words: int = 1_000_000):
        super().__init__()
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.special = [t["content"] for t in spec["added_tokens"]]
        vocab = spec["model"]["vocab"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        # Byte values stand as printable characters in the file; the others follow from U+0100 on.
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        byte_of = {chr(b): b for b in plain}
        byte_of |= {chr(0x100 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
        self.rank = {(vocab[a], vocab[b]): i for i, (a, b) in enumerate(merges)}
        self.parts = {vocab[a + b]: (vocab[a], vocab[b], i) for i, (a, b) in reversed([*enumerate(merges)])}
        # A trie over the tokens' bytes: children by byte, and the token that ends at the node.
        self.children: list[dict[int, int]] = [{}]
        self.token: list[int] = [-1]
        for text, token in vocab.items():
            if text in self.special:
                continue
            node = 0
            for ch in text:
                if byte_of[ch] not in self.children[node]:
                    self.children[node][byte_of[ch]] = len(self.children)
                    self.children.append({})
                    self.token.append(-1)
                node = self.children[node][byte_of[ch]]
            self.token[node] = token
        self.max_states, self.max_words = max_states, max_words
        self.fits: dict[tuple[int, int], bool] = {}
        self._forget_states()

    def _forget_states(self) -> None:
        # A state lists the places where a token may still be growing: its trie
        # node, the token before it, and the count there relative to now.
        start = ((0, -1, 0),)
        self.states, self.ids, self.steps = [start], {start: 0}, [{}]

    def _spine(self, token: int, right: bool) -> list[tuple[int, float]]:
        """Pieces at a token's edge from bytes up, each with the rank of the merge that ends it."""
        ends, out = float("inf"), []
        while token >= 0:
            out.append((token, ends))
            left_part, right_part, ends = self.parts.get(token, (-1, -1, 0))
            token = right_part if right else left_part
        return out[::-1]

    def neighbours(self, a: int, b: int) -> bool:
        """Whether a, b is the encoding of its own concatenation: replay the
        merges of both by rank; no merge across the border may come first. Of
        merges of one rank the leftmost is first."""
        if a < 0:
            return True
        known = self.fits.get((a, b))
        if known is None:
            left, right, known = self._spine(a, True), self._spine(b, False), True
            i = j = 0
            while known:
                (x, x_ends), (y, y_ends) = left[i], right[j]
                across = self.rank.get((x, y))
                if across is not None and across < x_ends and across <= y_ends:
                    known = False
                elif x_ends == y_ends == float("inf"):
                    break
                elif x_ends <= y_ends:
                    i += 1
                else:
                    j += 1
            if len(self.fits) > 4 * self.max_words:
                self.fits.clear()
            self.fits[a, b] = known
        return known

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        grown, last, count = [], -1, 0
        for node, before, relative in self.states[state]:
            node = self.children[node].get(byte, 0)
            if node:
                token = self.token[node]
                if last < 0 and token >= 0 and self.neighbours(before, token):
                    last, count = token, relative + 1
                if self.children[node]:
                    grown.append((node, before, relative))
        after = (*((node, before, relative - count) for node, before, relative in grown), (0, last, 0))
        if after not in self.ids:
            self.ids[after] = len(self.states)
            self.states.append(after)
            self.steps.append({})
        step = self.steps[state][byte] = (self.ids[after], count)
        return step

    def __missing__(self, word: str) -> int:
        if len(self.states) > self.max_states:
            self._forget_states()
        if len(self) > self.max_words:
            self.clear()
        state = count = 0
        for byte in word.encode("utf-8"):
            state, emitted = self.steps[state].get(byte) or self._compile(state, byte)
            count += emitted
        self[word] = count
        return count


@lru_cache(2)
def transducer(path: str) -> WordTransducer:
    return WordTransducer(path)


def count_tokens(texts: list[str], words: WordTransducer, block_chars: int = 2_000_000) -> list[int]:
    """Tokens of each text, without added begin or end tokens. A special
    token's string inside a text is that one token, as the tokenizer library
    reads it by default."""
    counts, block, owners, size = [0] * len(texts), [], [], 0

    def flush() -> None:
        nonlocal block, owners, size
        if not block:
            return
        # Pieces stand between line feeds of class STOP, which belong to no word.
        joined = "\n" + "\n".join(block) + "\n"
        classes = character_classes()[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)]
        stops = np.cumsum([0, *(len(x) + 1 for x in block)])
        classes[stops] = STOP
        starts = word_starts(classes)
        # A piece's first character always starts a word, so cutting there keeps the marks right.
        first = np.searchsorted(starts, stops)
        cuts = starts.tolist()
        for owner, i, j in zip(owners, first[:-1].tolist(), first[1:].tolist()):
            found = [joined[a:b] for a, b in pairwise(cuts[i + 1:j + 1])]
            counts[owner] += sum(map(words.__getitem__, found))
        block, owners, size = [], [], 0

    for k, text in enumerate(texts):
        pieces = [text]
        for special in words.special:
            pieces = [q for p in pieces for q in p.split(special)]
        counts[k] += len(pieces) - 1
        for piece in filter(None, pieces):
            block.append(piece)
            owners.append(k)
            size += len(piece)
            if size >= block_chars:
                flush()
    flush()
    return counts


def token_counts(docs: DataFrame, tokenizer_path: str, limit: int = 1024) -> DataFrame:
    """One row per document: its UTF-8 bytes, its tokens and whether they
    exceed ``limit``. ``tokenizer_path`` is a byte-level BPE file every executor
    can open.

    A null text counts as empty: no bytes, no tokens. Texts are read whole;
    repeated rows are counted each; other columns are ignored."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = transducer(tokenizer_path)
        for batch in batches:
            texts = [t or "" for t in batch["text"]]
            tokens = count_tokens(texts, words)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_bytes": [len(t.encode("utf-8")) for t in texts],
                                "n_tokens": tokens, "over_limit": [n > limit for n in tokens]})

    id_type = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInPandas(
        count, f"doc_id {id_type}, n_bytes long, n_tokens long, over_limit boolean")
