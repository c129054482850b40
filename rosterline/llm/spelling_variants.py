"""Words that are one edit apart, and the form each rare spelling stands for.

Two words differ by one inserted, deleted or replaced character exactly if their
common prefix and common suffix together reach the longer one's length less one.
Words are compared as matrices of padded code points, a tile of words with another
at once. One edit leaves the first or the second half of a word as it is, so only
words that share a half meet in a tile.
"""

from __future__ import annotations

import itertools
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import materialize
from .tiles import boundaries, meetings, whole_groups

# Runs of these characters are words; all of them are single bytes in Latin-1.
# A-Z become lower case, everything else parts words.
LETTERS = bytes([c + 32 if 0x41 <= c <= 0x5A else c if 0x61 <= c <= 0x7A or c >= 0xC0 else 0x20 for c in range(256)])


def _count_rows(min_chars: int, at_once: int = 150_000):
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()

        def counted() -> Iterator[pd.DataFrame]:
            items = ((w, n) for w, n in counts.items() if len(w) >= min_chars)
            while part := list(itertools.islice(items, 20_000)):
                yield pd.DataFrame({"word": [w.decode("latin-1") for w, _ in part], "n": [n for _, n in part]})
            counts.clear()

        for batch in batches:
            for text in batch["text"]:
                counts.update((text or "").encode("latin-1", "replace").translate(LETTERS).split())
                if len(counts) >= at_once:
                    yield from counted()
        yield from counted()
    return rows


def word_counts(docs: DataFrame, min_chars: int = 5, min_count: int = 3) -> DataFrame:
    """``word`` and ``n``: every word of ``min_chars`` letters and more, with
    its occurrences if there are at least ``min_count``."""
    return (docs.select("text").mapInPandas(_count_rows(min_chars), "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def half_keys(word: Column) -> Column:
    """The halves (``shorter``, ``side``, ``half``) by which a word meets those
    one edit away.

    ``shorter`` is the length of the shorter word of a pair, which a word can be
    itself or not, and sets where both are cut."""
    n = F.length(word)
    keys = []
    for shorter in (n, n - 1):
        cut = F.floor(shorter / 2).cast("int")
        keys += [F.struct(shorter.alias("shorter"), F.lit(0).alias("side"), F.substring(word, F.lit(1), cut).alias("half")),
                 F.struct(shorter.alias("shorter"), F.lit(1).alias("side"), F.right(word, shorter - cut).alias("half"))]
    return F.array(*keys)


def _padded(words: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code points by column, once with all first characters in line and once with all last ones."""
    width = int(lengths.max())
    chars = np.frombuffer("".join(words).encode("latin-1"), np.uint8)
    row = np.repeat(np.arange(len(words)), lengths)
    place = np.arange(len(chars)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    ahead, behind = np.zeros((width, len(words)), np.uint8), np.zeros((width, len(words)), np.uint8)
    ahead[place, row] = chars
    behind[lengths[row] - 1 - place, row] = chars
    return ahead, behind


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many of the first columns agree, for every row of one tile and of the other."""
    same = a[0][:, None] == b[0][None, :]
    length = same.astype(np.uint8 if len(a) < 256 else np.uint32)
    for x, y in zip(a[1:], b[1:]):
        same &= x[:, None] == y[None, :]
        if not same.any():
            break
        length += same
    return length


def one_edit_apart(words: np.ndarray, a: slice = slice(None), b: slice = slice(None)) -> tuple[np.ndarray, np.ndarray]:
    """Whether each word of tile ``a`` is one edit from each of tile ``b``, and
    the length of their common prefix."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ahead, behind = _padded(words, lengths)
    prefix = _common(ahead[:, a], ahead[:, b])
    longer, shorter = (f(lengths[a][:, None], lengths[b][None, :]) for f in (np.maximum, np.minimum))
    # In words like "aa" and "aaa" both overlap, and count no character of the shorter one twice.
    reach = np.minimum(prefix.astype(np.int32) + _common(behind[:, a], behind[:, b]), shorter)
    return (reach >= longer - 1) & (prefix < longer), prefix


def _near_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each word how many near ones it met in a tile, and the most frequent of them."""
    together = ["shorter", "side", "half", "low", "high"]
    for block in whole_groups(batches, together, 512):
        group = np.zeros(len(block), np.int32)
        group[boundaries(block, together)[1:]] = 1
        # In order of preference, so that the first near word of a row is its best.
        block = block.assign(group=np.cumsum(group)).sort_values(["n", "word"], ascending=[False, True], ignore_index=True)
        words, group = block["word"].to_numpy(), block["group"].to_numpy()
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        shorter, side = block["shorter"].to_numpy(), block["side"].to_numpy()
        second, apart = block["second"].to_numpy(), (block["low"] != block["high"]).to_numpy()
        counts = block["n"].to_numpy()
        for at in range(0, len(block), 512):
            a = slice(at, at + 512)
            near, prefix = one_edit_apart(words, a)
            near &= group[a][:, None] == group[None, :]
            near &= np.minimum(lengths[a][:, None], lengths[None, :]) == shorter[a][:, None]
            near &= (side[a][:, None] == 0) | (prefix < shorter[a][:, None] // 2)  # else they met by their first halves
            near &= ~apart[a][:, None] | (second[a][:, None] != second[None, :])
            many = near.sum(1)
            of = np.flatnonzero(many)
            best = near[of].argmax(1)
            yield pd.DataFrame({"word": words[a][of], "n_near": many[of], "form": words[best], "form_n": counts[best]})


def near_words(counts: DataFrame) -> DataFrame:
    """``word``, ``n_near``, ``form`` and ``form_n``: for every word of
    ``counts`` (``word``, ``n``) with others one edit away their number, and the
    one with the largest ``n``, the least in code point order if several have it."""
    keyed = counts.select("word", "n", F.inline(half_keys(F.col("word"))))
    found = (meetings(keyed, ("shorter", "side", "half"), "word", 1024)
             .mapInPandas(_near_rows, "word string, n_near long, form string, form_n long"))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"),
                                      F.min(F.struct((-F.col("form_n")).alias("_n"), "form")).alias("_best"))
            .select("word", "n_near", "_best.form", (-F.col("_best._n")).alias("form_n")))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of the chain of forms that starts at the word.

    Counts at least double along a chain, so it has no circle, and as each round
    doubles the stretch that a word looks ahead, six rounds are enough for any."""
    roots = materialize(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = roots.select(F.col("word").alias("_at"), F.col("root").alias("_next"))
        after = materialize(roots.join(ahead, roots["root"] == ahead["_at"], "left")
                            .select("word", F.coalesce("_next", "root").alias("root"),
                                    F.col("_next").isNotNull().alias("_moved")), "roots")
        roots = after.select("word", "root")
        if after.where("_moved").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, times: int = 2) -> DataFrame:
    """One row per word of the column ``text``: ``word``, ``form``,
    ``root``, ``n``, ``n_near`` and ``form_n``.

    Words have at least five letters and three occurrences. A word's ``form`` is
    the most frequent word one edit away if it occurs at least ``times`` (two or
    more) as often, else null; ``root`` is the form's form and so on. Null texts and
    texts without letters have no words; repeated rows count again. Other columns are
    ignored."""
    counts = materialize(word_counts(docs), "word_counts")
    near = materialize(near_words(counts), "near_words")
    chosen = near.join(counts, "word").select(
        "word", "n_near", *[F.when(F.col("form_n") >= times * F.col("n"), F.col(c)).alias(c) for c in ("form", "form_n")])
    roots = _roots(chosen.where(F.col("form").isNotNull()))
    return (counts.join(chosen, "word", "left").join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"))
