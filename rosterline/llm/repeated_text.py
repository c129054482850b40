"""Removing passages that an earlier document holds already.

A byte goes if it lies in a string of ``length`` bytes that also starts in a
document with a smaller id. Sorting every suffix of a large collection would move
each byte dozens of times, so the work narrows first:

1. Anchors. Of each window of ``length`` bytes the 16-byte string with the least
   hash is an anchor. Equal windows have equal anchors, so a repeated window has
   an anchor that stands in several documents. About one byte in 18 is one.
2. Contexts. Around shared anchors, the bytes that windows with the anchor can
   cover are cut out and brought together by anchor.
3. Suffix sorting. Contexts that meet are sorted deep-shallow; neighbours that
   agree in ``length`` bytes are repeats, and the least id keeps its copy.

Inside a passage that very many documents share, contexts are equal. They arrive in
order, so all but the first are settled as they pass, and only different contexts of
an anchor are held: those where the passage begins and ends. Equal windows have their
anchor at the same place, so windows are sorted one such place at a time, which needs
about 300 bytes for each context held.

Texts are compared byte by byte; hashes only choose what meets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import materialize
from .suffix_sort import sort_suffixes

ANCHOR = 16


def _bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8")


def anchor_hashes(data: bytes) -> np.ndarray:
    """A hash of the 16 bytes at each position."""
    n = len(data) - ANCHOR + 1
    words = np.zeros(n + 8, np.uint64)
    for shift in range(8):
        part = np.frombuffer(data, "<u8", (len(data) - shift) // 8, shift)
        words[shift::8] = part[:len(words[shift::8])]
    h = words[:n] * np.uint64(0x9E3779B97F4A7C15) ^ (words[8:] * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(7))
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _sliding(values: np.ndarray, width: int, best) -> np.ndarray:
    """Least or greatest value of each ``width`` neighbours."""
    reach = 1
    while reach * 2 <= width:
        values, reach = best(values[:-reach], values[reach:]), reach * 2
    return best(values[:len(values) - (width - reach)], values[width - reach:]) if reach < width else values


def anchors(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the anchors of a text; one under ``length`` bytes has none."""
    if len(data) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    h, width = anchor_hashes(data), length - ANCHOR + 1
    least = np.pad(_sliding(h, width, np.minimum), width - 1)
    at = np.flatnonzero(_sliding(least, width, np.maximum) == h)
    return at, h[at].view(np.int64)


def _anchor_rows(length: int):
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), 200):
                part = batch.iloc[i:i + 200]
                found = [anchors(_bytes(t), length) for t in part["text"]]
                counts = [len(at) for at, _ in found]
                yield pd.DataFrame({
                    "anchor": np.concatenate([h for _, h in found]),
                    "doc_id": np.repeat(part["doc_id"].to_numpy(), counts),
                    "at": np.concatenate([at for at, _ in found]).astype(np.int32)})
    return rows


def _context_rows(length: int):
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), 200):
                anchors_of, docs, places, contexts = [], [], [], []
                for doc, text, at in zip(*(batch[c].iloc[i:i + 200] for c in ("doc_id", "text", "places"))):
                    data, at = _bytes(text), np.asarray(at, np.int64)
                    anchors_of.append(anchor_hashes(data)[at].view(np.int64))
                    docs.append(np.full(len(at), doc))
                    places.append(at.astype(np.int32))
                    starts = np.maximum(at + ANCHOR - length, 0)
                    contexts.extend(data[a:b] for a, b in zip(starts.tolist(), (at + length).tolist()))
                yield pd.DataFrame({"anchor": np.concatenate(anchors_of), "doc_id": np.concatenate(docs),
                                    "at": np.concatenate(places), "context": contexts})
    return rows


def _starts(at: np.ndarray, length: int) -> np.ndarray:
    """Where contexts start in their texts, by the places of their anchors."""
    return np.maximum(at.astype(np.int64) + ANCHOR - length, 0)


def repeated_spans(group: pd.DataFrame, length: int) -> pd.DataFrame:
    """Spans (doc_id, start, end) of the repeats among contexts (anchor,
    doc_id, at, context) of whole anchors."""
    # A context that is alone with its anchor has nothing to agree with.
    _, anchor, many = np.unique(group["anchor"].to_numpy(), return_inverse=True, return_counts=True)
    group = group[many[anchor] > 1]
    if not len(group):
        return pd.DataFrame({"doc_id": [], "start": [], "end": []}, dtype=np.int64)
    docs, at, contexts = group["doc_id"].to_numpy(), group["at"].to_numpy().astype(np.int64), group["context"]
    data = np.frombuffer(b"".join(contexts), np.uint8)
    sizes = contexts.map(len).to_numpy(np.int64)
    begins, starts = np.cumsum(sizes) - sizes, _starts(at, length)
    repeated = np.zeros((len(group), length - ANCHOR + 1), bool)
    for place in range(repeated.shape[1]):
        first = at + place - (length - ANCHOR) - starts
        rows = np.flatnonzero((first >= 0) & (first + length <= sizes))
        if len(rows):
            order, same = sort_suffixes(data, (begins + first)[rows], length)
            rows = rows[order]
            edges = np.flatnonzero(np.append(True, same[1:] != same[:-1]))
            least = np.minimum.reduceat(docs[rows], edges)
            repeated[rows, place] = np.repeat(least, np.diff(np.append(edges, len(rows)))) < docs[rows]
    # Neighbouring repeats are one span.
    edge = np.diff(np.pad(repeated, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    rows, opens = np.nonzero(edge == 1)
    closes = np.nonzero(edge == -1)[1]
    shift = at[rows] - (length - ANCHOR)
    return pd.DataFrame({"doc_id": docs[rows], "start": shift + opens, "end": shift + closes - 1 + length})


def _span_rows(length: int, together: int = 60_000):
    """Contexts arrive in order of anchor, context and id."""
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        last = None
        for batch in batches:
            if not len(batch):
                continue
            block = batch if last is None else pd.concat([last, batch], ignore_index=True)
            anchor, context, docs = (block[c].to_numpy() for c in ("anchor", "context", "doc_id"))
            new = np.append(True, (anchor[1:] != anchor[:-1]) | (context[1:] != context[:-1]))
            least = docs[np.flatnonzero(new)[np.cumsum(new) - 1]]
            # A smaller id has the whole context, if it is long enough to hold a window.
            copies = docs > least
            found = block[copies & (block["context"].map(len).to_numpy() >= length)]
            starts = _starts(found["at"].to_numpy(), length)
            yield pd.DataFrame({"doc_id": found["doc_id"].to_numpy(), "start": starts,
                                "end": starts + found["context"].map(len).to_numpy(np.int64)})
            # The first of the last run goes on into the next batch, where its copies may follow.
            first = int(np.flatnonzero(new)[-1])
            last = block.iloc[first:first + 1]
            copies[first] = True
            if not copies.all():
                held.append(block[~copies])
            if sum(map(len, held)) >= together and held[0]["anchor"].iloc[0] != anchor[-1]:
                block = pd.concat(held, ignore_index=True)
                whole = int(np.searchsorted(block["anchor"].to_numpy(), anchor[-1]))
                yield repeated_spans(block.iloc[:whole], length)
                held = [block.iloc[whole:]] if whole < len(block) else []
        if last is not None:
            yield repeated_spans(pd.concat([*held, last], ignore_index=True), length)
    return rows


def _cut_rows(length: int):
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc, text, copy, spans in zip(*(batch[c] for c in ("doc_id", "text", "copy", "spans"))):
                data, kept, end, n_spans = _bytes(text), [], 0, 0
                if copy and len(data) >= length:
                    spans = [(0, len(data))]
                for a, b in sorted((s[0], s[1]) for s in (spans if spans is not None else ())):
                    if a > end or not n_spans:
                        kept.append(data[end:a])
                        n_spans += 1
                    end = max(end, b)
                kept = b"".join([*kept, data[end:]])
                out.append((doc, len(data), len(data) - len(kept), n_spans, hashlib.sha256(kept).hexdigest(), kept))
            yield pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])
    return rows


def remove_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``
    (maximal removed runs), ``kept_sha256`` and ``kept``, the remaining bytes.

    Texts count as UTF-8 bytes, a null text as none. Strings are judged on the
    input, not on what is left, and never cross documents; texts under
    ``length`` bytes stay whole. Rows that share an id are one document's: they
    do not repeat one another, and spans found in one apply to each. Other
    columns are ignored."""
    texts = docs.select("doc_id", "text")
    # Of equal texts all but the first go whole and take no further part.
    digests = texts.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"))
    first = digests.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    copies = materialize(digests.join(first.where("first < last"), "digest").where("doc_id > first")
                         .select("doc_id").distinct(), "copies")

    meeting = Window.partitionBy("anchor")
    shared = (texts.mapInPandas(_anchor_rows(length), "anchor long, doc_id long, at int")
              .withColumn("low", F.min("doc_id").over(meeting)).withColumn("high", F.max("doc_id").over(meeting))
              .where("low < high"))
    places = materialize(shared.groupBy("doc_id").agg(F.sort_array(F.collect_set("at")).alias("places"))
                         .join(copies, "doc_id", "left_anti"), "places")
    spans = (places.join(texts, "doc_id")
             .mapInPandas(_context_rows(length), "anchor long, doc_id long, at int, context binary")
             .repartition("anchor").sortWithinPartitions("anchor", "context", "doc_id")
             .mapInPandas(_span_rows(length), "doc_id long, start int, end int"))
    of_document = materialize(spans.distinct().groupBy("doc_id").agg(
        F.collect_list(F.array("start", "end")).alias("spans")), "spans")
    return (texts.join(of_document, "doc_id", "left")
            .join(copies.withColumn("copy", F.lit(True)), "doc_id", "left")
            .select("doc_id", "text", F.coalesce("copy", F.lit(False)).alias("copy"), "spans")
            .mapInPandas(_cut_rows(length), "doc_id long, n_bytes long, n_removed long, n_spans long, "
                                            "kept_sha256 string, kept binary"))
