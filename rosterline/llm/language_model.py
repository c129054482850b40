"""Scoring documents with a language model learned from the collection.

The network (``gated_network``) predicts a short list of the most frequent
words, the end of a text, and ``other``. What another word is follows from its
count among all others, so every text has a proper probability. Counts cover
all training documents.

Words at or above one in ``FREQUENT_SHARE`` tokens can number no more than that,
so their counts go to every task. Rarer words look up their counts by a join, in
which, being rare, none is a hot key. Learners start alike, each reads its part of
the training documents, and the mean of their parameters is the model or the start of
the next round.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import gated_network as network
from .common import materialize

FREQUENT_SHARE = 500_000
CLASSES, PER_CLASS = 32, 32
OTHER = 1
CLOSE = b""  # stands for a text's end among counted words; no word is empty


def tokens(text: str | None) -> list[bytes]:
    """Words in UTF-8 with A-Z in lower case; they part at ASCII white space."""
    return (text or "").encode("utf-8").lower().split()


def held_out(doc_id: Column, folds: int = 7, fold: int = 2) -> Column:
    """Whether a document is kept from training: a checksum of its id decides."""
    return F.coalesce(F.crc32(F.encode(doc_id.cast("string"), "UTF-8")) % folds == fold, F.lit(False))


def _count_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: Counter = Counter()

    def rows() -> pd.DataFrame:
        return pd.DataFrame({"word": list(counts.keys()), "n": list(counts.values())})

    for batch in batches:
        for text in batch["text"]:
            counts.update(tokens(text))
        counts[CLOSE] += len(batch)
        if len(counts) > 500_000:
            yield rows()
            counts.clear()
    yield rows()


class _Lookup(dict):
    """A dict that gives ``other`` for what it lacks, and does not keep it."""

    def __init__(self, items, other):
        super().__init__(items)
        self.other = other

    def __missing__(self, key):
        return self.other

    def __reduce__(self):
        return _Lookup, (dict(self), self.other)


class Vocabulary:
    """Frequent words with their counts, and the symbols of the short list."""

    def __init__(self, frequent: list[tuple[bytes, int]], n_tokens: int, n_words: int):
        listed = sorted((x for x in frequent if x[0] != CLOSE), key=lambda x: (-x[1], x[0]))[:CLASSES * PER_CLASS - 2]
        self.counts = dict(frequent)
        closes = self.counts.get(CLOSE, 0)
        rest = n_tokens - closes - sum(n for _, n in listed)
        self.symbol_counts = np.zeros(CLASSES * PER_CLASS)
        self.symbol_counts[:2 + len(listed)] = [closes, rest, *(n for _, n in listed)]
        self.symbols = _Lookup({w: i + 2 for i, (w, _) in enumerate(listed)}, OTHER)
        self.n_tokens, self.n_words = n_tokens, n_words
        # One more kind of word than was seen takes the unseen ones.
        self.others = math.log10(rest + n_words - len(listed) - (closes > 0) + 1)

    def encode(self, words: list[bytes]) -> np.ndarray:
        codes = np.empty(len(words) + 1, np.int16)
        codes[:-1] = np.fromiter(map(self.symbols.__getitem__, words), np.int16, len(words))
        codes[-1] = network.END
        return codes


def _encoded_rows(shared):
    """Each text read once: its symbols, what its frequent words add to the
    scores, and its rare words, whose counts are not known here."""
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary = shared.value
        closes = CLOSE in vocabulary.counts
        log_of = _Lookup({w: math.log10(n + 1) for w, n in vocabulary.counts.items()}, 0.0)
        # By symbol; what a symbol stands for alone is no part of the others.
        listed = np.array([0.0, 0.0, *(log_of[w] for w in vocabulary.symbols)])
        for batch in batches:
            for i in range(0, len(batch), 2000):
                part, out = batch.iloc[i:i + 2000], []
                for text in part["text"]:
                    words = tokens(text)
                    codes = vocabulary.encode(words)
                    rare = Counter(w for w in words if w not in log_of)
                    known = math.fsum(map(log_of.__getitem__, words))
                    out.append((codes.tobytes(), len(codes), len(words) - rare.total() + closes, known + log_of[CLOSE],
                                known - listed[codes].sum() - int((codes == OTHER).sum()) * vocabulary.others,
                                list(rare.keys()), list(rare.values())))
                frame = pd.DataFrame(out, columns=["codes", "n_tokens", "n_frequent", "base", "others", "rare", "times"])
                frame.insert(0, "doc_id", part["doc_id"].to_numpy())
                yield frame
    return rows


def _symbols(codes: Iterable[bytes]) -> list[np.ndarray]:
    return [np.frombuffer(c, np.int16) for c in codes]


def _learner(shared):
    """Each task reads its documents from the common start and returns its parameters."""
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        p = {n: v.copy() for n, v in shared.value.items()}
        held = [c for batch in batches for c in _symbols(batch["codes"])]
        if held:
            symbols = np.concatenate(held)
            network.train(p, symbols)
            flat = np.concatenate([p[n].reshape(-1) for n in sorted(p)]).astype(np.float64)
            yield pd.DataFrame({"i": np.arange(len(flat)), "weighted": flat * len(symbols), "weight": float(len(symbols))})
    return rows


def learn(training: DataFrame, vocabulary: Vocabulary, rounds: int = 3, learner_tokens: int = 1_500_000) -> network.Parameters:
    """Parameters learned from all of ``training`` (``row`` and ``codes``), each text once.

    The texts are dealt by hash into rounds, and those of a round evenly to learners of
    about ``learner_tokens`` tokens each, however the input is partitioned. A round
    starts from the mean of the one before. A small collection has one learner and
    one round."""
    learners = max(1, math.ceil(vocabulary.n_tokens / learner_tokens))
    rounds = min(rounds, learners)
    context = training.sparkSession.sparkContext
    p = network.initial(vocabulary.symbol_counts, CLASSES)
    for number in range(rounds):
        own = training.where(F.pmod(F.xxhash64(F.lit(1), "row"), F.lit(rounds)) == number)
        mean = (own.select("codes").repartition(math.ceil(learners / rounds))
                .mapInPandas(_learner(context.broadcast(p)), "i int, weighted double, weight double")
                .groupBy("i").agg((F.sum("weighted") / F.sum("weight")).alias("value")).toPandas().sort_values("i"))
        at = 0
        for n in sorted(p) if len(mean) else ():
            p[n] = mean["value"].to_numpy(np.float32)[at:at + p[n].size].reshape(p[n].shape)
            at += p[n].size
    return p


def _score_rows(shared):
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), 2000):
                part = batch.iloc[i:i + 2000]
                logs = network.log_likelihoods(shared.value, _symbols(part["codes"])) / math.log(10)
                yield part.drop(columns="codes").assign(network=logs)
    return rows


def score_documents(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``held_out``, ``n_tokens`` (its words
    and one end), ``n_known`` (those seen in training), ``train_tokens``,
    ``base_score`` (log10 probability by add-one word frequencies) and
    ``score`` (by the model).

    A null text is an empty one, which is scored for ending at once. Rows that
    repeat an id and text get the same scores each. Without training documents
    both scores rest on no counts at all. Other columns are ignored."""
    texts = docs.select("doc_id", "text")
    training = texts.where(~held_out(F.col("doc_id")))
    counts = materialize(training.select("text").mapInPandas(_count_rows, "word binary, n long")
                         .groupBy("word").agg(F.sum("n").alias("c")), "word_counts")
    n_words, n_tokens = counts.agg(F.count(F.lit(1)), F.coalesce(F.sum("c"), F.lit(0))).first()
    frequent = (F.col("c") * FREQUENT_SHARE >= n_tokens) | (F.col("word") == F.lit(CLOSE))
    vocabulary = Vocabulary([(bytes(r["word"]), r["c"]) for r in counts.where(frequent).collect()], n_tokens, n_words)
    context = docs.sparkSession.sparkContext
    id_type = dict(docs.dtypes)["doc_id"]
    sums = "n_tokens long, n_frequent long, base double, others double"
    encoded = texts.mapInPandas(_encoded_rows(context.broadcast(vocabulary)),
                                f"doc_id {id_type}, codes binary, {sums}, rare array<binary>, times array<int>")
    encoded = materialize(encoded.withColumn("row", F.monotonically_increasing_id()), "encoded")
    p = learn(encoded.where(~held_out(F.col("doc_id"))), vocabulary)

    scored = (encoded.select("row", "doc_id", "n_tokens", "n_frequent", "base", "others", "codes")
              .mapInPandas(_score_rows(context.broadcast(p)), f"row long, doc_id {id_type}, {sums}, network double"))
    rare = (encoded.select("row", F.inline(F.arrays_zip(F.col("rare").alias("word"), F.col("times").alias("n"))))
            .join(counts.where(~frequent), "word")
            .groupBy("row").agg(F.sum("n").alias("known"), F.sum(F.col("n") * F.log10(F.col("c") + 1)).alias("logs")))
    logs = F.coalesce("logs", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens",
        (F.col("n_frequent") + F.coalesce("known", F.lit(0))).cast("long").alias("n_known"),
        F.lit(n_tokens).cast("long").alias("train_tokens"),
        (F.col("base") + logs - F.col("n_tokens") * math.log10(n_tokens + n_words + 1)).alias("base_score"),
        (F.col("network") + F.col("others") + logs).alias("score"))
