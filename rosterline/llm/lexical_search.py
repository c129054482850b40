"""Ranking documents for a set of queries by the words they share.

A document's score for a query is an inner product: of the query's term counts
with the document's term values, which weigh how rare a term is and how often the
document has it for its length. Executors read each text once and keep only the
terms that the queries have. Each task grows ball trees over its documents'
vectors and searches them best-first, carrying each query's best documents from tree
to tree, so later trees are mostly given up near their roots.

Scores are whole numbers and the same on every machine.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .ball_tree import BallTree, Queries
from .common import materialize

# Terms are runs of ASCII letters and digits and of all other than ASCII
# characters; only A-Z become lower case.
TERM_BYTES = bytes([c + 32 if 0x41 <= c <= 0x5A else c if chr(c).isalnum() or c >= 0x80 else 0x20 for c in range(256)])


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8").translate(TERM_BYTES).split()


def _posting_rows(shared):
    """(doc_id, n, terms, counts) of every text: its length in terms and those the queries have."""
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = shared.value
        for batch in batches:
            lengths, found, counts = [], [], []
            for text in batch["text"]:
                own = terms(text)
                known = Counter(number[t] for t in own if t in number)
                lengths.append(len(own))
                found.append(np.fromiter(known.keys(), np.int32, len(known)))
                counts.append(np.fromiter(known.values(), np.int32, len(known)))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n": lengths, "terms": found, "counts": counts})
    return rows


def term_weights(n_docs: int, frequencies: np.ndarray) -> np.ndarray:
    """More for a term that fewer documents have."""
    return np.floor(1000 * np.log((2.0 * n_docs + 2) / (2.0 * frequencies + 1))).astype(np.int64)


def term_values(weights: np.ndarray, counts: np.ndarray, lengths: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
    """What a term adds to a document's score: its weight, by how often it stands
    there against the document's length relative to the mean."""
    slack = 25 + 75 * lengths * n_docs // max(n_terms, 1)
    return weights * (1_000_000_000 * counts // (1000 * counts + 8 * slack))


def _search_rows(shared, k: int, together: int = 4096):
    """(query, doc_id, score) of the best documents of this task for each query."""
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        wanted, weights, n_docs, n_terms = shared.value
        queries = Queries(wanted, k)

        def search(block: pd.DataFrame) -> None:
            many = block["terms"].map(len).to_numpy()
            at, counts = np.concatenate(block["terms"].to_numpy()), np.concatenate(block["counts"].to_numpy()).astype(np.int64)
            values = term_values(weights[at], counts, np.repeat(block["n"].to_numpy(), many), n_docs, n_terms)
            BallTree(block["doc_id"].to_numpy(), np.append(0, np.cumsum(many)), at, values, len(weights)).search(queries)

        held: list[pd.DataFrame] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= together:
                search(pd.concat(held))
                held = []
        if sum(map(len, held)):
            search(pd.concat(held))
        found = [(q, doc, -score) for q, best in enumerate(queries.best) for score, doc in best]
        yield pd.DataFrame(found, columns=["query", "doc_id", "score"])
    return rows


def _ranked_block(docs: DataFrame, items: list[str], k: int) -> DataFrame:
    context = docs.sparkSession.sparkContext
    counted = [Counter(terms(text)) for text in items]
    number = {t: i for i, t in enumerate(sorted(set().union(*counted)))}
    postings = materialize(docs.mapInPandas(_posting_rows(context.broadcast(number)),
                                            "doc_id long, n long, terms array<int>, counts array<int>"), "postings")
    n_docs, n_terms = postings.where("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    frequencies = np.zeros(len(number), np.int64)
    for term, n in postings.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        frequencies[term] = n
    wanted = np.zeros((len(number), len(items)), np.int64)
    for query, own in enumerate(counted):
        for term, n in own.items():
            wanted[number[term], query] = n
    shared = context.broadcast((wanted, term_weights(n_docs, frequencies), n_docs, n_terms))
    return (postings.where(F.size("terms") > 0)
            .mapInPandas(_search_rows(shared, k), "query int, doc_id long, score long"))


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 10, items_at_once: int = 256,
                     chars_at_once: int = 200_000) -> DataFrame:
    """The ``k`` best documents (``doc_id``, ``text``) for each of ``items``
    (``item_id``, ``text``): ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    Equal scores rank by id; documents that share no weighted term with an item
    are not ranked for it, so it can have fewer or none. Null and empty texts have no
    terms. Items that repeat an id with another text are ranked each on its own;
    exact copies count once. Documents that repeat an id are ranked each; those
    without an id are left out. Other columns are ignored.

    Items are searched in blocks of at most ``items_at_once`` items and, unless one
    item is longer, about ``chars_at_once`` characters: one pass over the documents for
    each block, and tables of bounded size in every task."""
    texts = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    usable = items.where(F.length("text") > 0).select("item_id", "text").distinct()
    n, chars = usable.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    blocks = max(1, math.ceil(n / items_at_once), math.ceil(chars / chars_at_once))
    found = None
    for b in range(blocks):
        of_block = (F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b)
        rows = usable.where(of_block).orderBy("item_id", "text").collect()
        best = _ranked_block(texts, [r["text"] for r in rows], k)
        names = docs.sparkSession.createDataFrame(
            [(i, r["item_id"]) for i, r in enumerate(rows)], f"query int, item_id {dict(items.dtypes)['item_id']}")
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        ranked = (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
                  .join(names, "query").select("item_id", "rank", "doc_id", "score"))
        found = ranked if found is None else found.unionByName(ranked)
    return found
