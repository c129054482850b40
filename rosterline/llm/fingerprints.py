"""Near copies by SimHash fingerprints, found through chains of segments.

A fingerprint's 64 bits are cut into five segments, arranged in a ring. If two
fingerprints differ in at most four bits, then from some segment on every chain
of consecutive segments differs in no more than its share of the four: the first
segment in none, the first two in at most one, three in two, four in three. So
fingerprints meet by a key of two neighbouring segments, one bit of the second
being free, and longer chains drop most of those that meet before whole fingerprints are
compared.

The key has 26 bits. Of n distinct fingerprints spread evenly, each meets about
n / 2,000,000 others by chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from .common import materialize
from .components import connected_components
from .tiles import boundaries, meetings, whole_groups

SEED = 42
MOST_DIFFERING = 4
EDGES = (0, 13, 26, 39, 52, 64)
SEGMENTS = len(EDGES) - 1


def fingerprint(text: str | None, n: int = 4) -> int:
    """64 bits, each set where more than half of the hashes of the text's
    ``n``-word shingles have it; 0 for a text without words."""
    found = (text or "").encode("utf-8").lower().split()
    if not found:
        return 0
    data = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    begins = np.append(0, ends[:-1] + 1)[:max(len(found) - n + 1, 1)]
    ends = ends[min(n, len(found)) - 1:]
    hashes = np.fromiter((xxhash.xxh64_intdigest(data[a:b], SEED) for a, b in zip(begins.tolist(), ends.tolist())),
                         np.uint64, len(begins))
    set_bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view("<u8")[0])


@F.pandas_udf(LongType())
def _fingerprints(texts: pd.Series) -> pd.Series:
    return pd.Series(np.array([fingerprint(t) for t in texts], np.uint64).view(np.int64))


def _segment(bits: Column, i: int) -> Column:
    i %= SEGMENTS
    return F.shiftrightunsigned(bits, EDGES[i]).bitwiseAND(F.lit((1 << (EDGES[i + 1] - EDGES[i])) - 1))


def chain_keys(bits: Column) -> Column:
    """The keys (``chain``, ``guest``) under which a fingerprint waits for others.

    It is at home under its own two segments, for each of the five starts. Segments
    that differ in one bit differ in parity, so it is enough that those with an even
    second segment are also guests where one of its bits is the other way."""
    keys = []
    for i in range(SEGMENTS):
        second = _segment(bits, i + 1)
        width = EDGES[(i + 1) % SEGMENTS + 1] - EDGES[(i + 1) % SEGMENTS]
        own = F.lit(i << 26) + F.shiftleft(_segment(bits, i), 13) + second
        flipped = F.array(*[F.struct((F.lit(i << 26) + F.shiftleft(_segment(bits, i), 13)
                                      + second.bitwiseXOR(F.lit(1 << b))).alias("chain"), F.lit(True).alias("guest"))
                            for b in range(width)])
        home = F.array(F.struct(own.alias("chain"), F.lit(False).alias("guest")))
        keys.append(F.when(F.bit_count(second) % 2 == 0, F.concat(home, flipped)).otherwise(home))
    return F.concat(*keys)


def _chain_mask(start: int, length: int) -> int:
    """The bits of a chain of segments around the ring."""
    return sum(((1 << (EDGES[i % SEGMENTS + 1] - EDGES[i % SEGMENTS])) - 1) << EDGES[i % SEGMENTS]
               for i in range(start, start + length))


MASKS = np.array([[_chain_mask(i, n) for n in range(SEGMENTS + 1)] for i in range(SEGMENTS)], np.uint64)


def least_labels(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the least node that the links (a, b) join it to."""
    label = np.arange(n)
    while len(a):
        least = np.minimum(label[a], label[b])
        after = label.copy()
        for side in (a, b):
            np.minimum.at(after, side, least)
            np.minimum.at(after, label[side], least)
        after = after[after]
        if (after == label).all():
            break
        label = after
    return label


def _pairs(begins: np.ndarray, n: int, at_once: int = 2_000_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs (i < j) of rows in one group, in portions of bounded size."""
    ends = np.repeat(np.append(begins[1:], n), np.diff(np.append(begins, n)))
    later = ends - np.arange(n) - 1
    upto = np.cumsum(later)
    at = 0
    while at < n:
        to = max(at + 1, int(np.searchsorted(upto, (upto[at - 1] if at else 0) + at_once)))
        many = later[at:to]
        i = np.repeat(np.arange(at, to), many)
        yield i, i + 1 + np.arange(len(i)) - np.repeat(np.cumsum(many) - many, many)
        at = to


def _link_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links (a, b) that join what is near within each group, no more than it has rows."""
    together = ["chain", "low", "high"]
    for block in whole_groups(batches, together, 20_000):
        bits, start = block["bits"].to_numpy().view(np.uint64), block["chain"].to_numpy() >> 26
        guest, second = block["guest"].to_numpy(), block["second"].to_numpy()
        apart = (block["low"] != block["high"]).to_numpy()
        found = []
        for i, j in _pairs(boundaries(block, together), len(block)):
            # Two guests differ from a third, not from each other; rows of one tile meet elsewhere.
            on = ~(guest[i] & guest[j]) & (~apart[i] | (second[i] != second[j]))
            i, j = i[on], j[on]
            for length in range(3, SEGMENTS + 1):
                differing = np.bitwise_count((bits[i] ^ bits[j]) & MASKS[start[i], length])
                on = differing <= length * MOST_DIFFERING // SEGMENTS
                i, j = i[on], j[on]
            found.append((i, j))
        label = least_labels(len(block), *(np.concatenate(x) for x in zip(*found)))
        linked = np.flatnonzero(label != np.arange(len(block)))
        own = bits.view(np.int64)
        yield pd.DataFrame({"a": own[label[linked]], "b": own[linked]})


def fingerprint_classes(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hex digits)
    and ``component_id``, the least id that links lead to.

    Fingerprints link if they differ in at most four bits. Texts without words,
    null ones included, have the fingerprint 0, which links like any other. Rows
    that repeat an id count each with their own text; rows without an id are
    left out. Other columns are ignored."""
    marked = materialize(docs.where(F.col("doc_id").isNotNull())
                         .select("doc_id", _fingerprints("text").alias("bits")), "fingerprints")
    # Equal fingerprints are one node from here on.
    nodes = materialize(marked.groupBy("bits").agg(F.min("doc_id").alias("id")), "nodes")
    waiting = nodes.select("bits", F.inline(chain_keys(F.col("bits"))))
    links = meetings(waiting, ("chain",), "bits").mapInPandas(_link_rows, "a long, b long").distinct()
    linked = nodes.join(connected_components(links).withColumnRenamed("node", "bits"), "bits")
    least = linked.groupBy("label").agg(F.min("id").alias("least"))
    named = nodes.join(linked.join(least, "label").select("bits", "least"), "bits", "left")
    return (marked.join(named.select("bits", F.coalesce("least", "id").alias("component_id")), "bits")
            .select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"))
