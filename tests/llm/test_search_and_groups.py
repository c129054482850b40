"""Ranked search, fingerprint classes and spelling variants against plain Python
versions of what they promise, on small rows made up for the tests."""

import collections
import itertools
import math
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from rosterline.llm import ball_tree, fingerprints, lexical_search, spelling_variants, tiles

SCHEMA = "doc_id long, text string, bits long, chain int, word string, n int, score double, `rank` string, label int"
SYLLABLES = "the and ing tion of ed er th wh ly ö ß eau".split()


def sentence(rng, n=60, parts=3):
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, parts))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Invented texts: ordinary ones, copies with few changes, and odd ones."""
    rng = random.Random(11)
    out = [(i, sentence(rng, rng.randint(5, 150))) for i in range(150)]
    for i in range(60):  # near copies of near copies
        words = out[-1][1].split() if i % 20 else sentence(rng, 400).split()
        words[rng.randrange(len(words))] = "changed"
        out.append((200 + i, " ".join(words)))
    out += [(300 + i, out[7][1]) for i in range(15)]
    out += [(400, None), (401, ""), (402, " \n\t "), (403, "?! 12"), (404, "one two"), (405, "ONE\ttwo"), (406, "Straße É é İ 🙂x"),
            (407, "a" * 4000), (408, sentence(rng, 20_000)), (409, "word " * 3000)]
    return out


@pytest.fixture(scope="module")
def docs(spark, rows):
    # The columns after the text clash with names that operators use.
    return spark.createDataFrame([(*r, 1, 1, "x", 1, 1.0, "x", 1) for r in rows], SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


# Ranked search

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def ranked(rows, items, k=10):
    counts = {i: collections.Counter(TERM.findall((t or "").translate(LOWER))) for i, t in rows}
    counts = {i: c for i, c in counts.items() if c}
    total, df = sum(sum(c.values()) for c in counts.values()), collections.Counter(t for c in counts.values() for t in c)
    out = set()
    for item, text in items:
        scores = []
        for doc, own in counts.items():
            m = 100 - 75 + 75 * sum(own.values()) * len(counts) // total
            score = sum(math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * df[t] + 1)))
                        * (1_000_000_000 * own[t] // (1000 * own[t] + 8 * m))
                        for t in TERM.findall((text or "").translate(LOWER)) if t in own)
            if score > 0:
                scores.append((-score, doc))
        out |= {(item, place, doc, -s) for place, (s, doc) in enumerate(sorted(scores)[:k], 1)}
    return out


def test_ranking_equals_a_full_comparison(spark, docs, rows):
    rng = random.Random(2)
    items = [(i, sentence(rng, rng.randint(1, 30))) for i in range(20)]
    items += [(30, rows[7][1]), (31, rows[3][1] * 3), (32, None), (33, ""), (34, "zzz"), (35, "ONE one two É"), (36, "!?")]
    table = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    expected = ranked(rows, items)
    for at_once in (256, 5):
        out = lexical_search.ranked_documents(docs, table, items_at_once=at_once)
        assert {tuple(r) for r in out.collect()} == expected
        assert out.count() == len(expected)


def test_ranking_of_empty_tables(spark, docs, nothing):
    items = spark.createDataFrame([(1, "the and")], "item_id long, text string")
    assert lexical_search.ranked_documents(nothing, items).count() == 0
    assert lexical_search.ranked_documents(docs, items.limit(0)).count() == 0


def test_tree_gives_up_subtrees_but_no_result():
    rng = np.random.default_rng(4)
    n, size = 3000, 400
    many = rng.integers(1, 12, n)
    at = np.concatenate([rng.choice(size, m, replace=False) for m in many])
    values = rng.integers(1, 10 ** 9, len(at))
    tree = ball_tree.BallTree(np.arange(n), np.append(0, np.cumsum(many)), at, values, size)
    wanted = (rng.random((size, 8)) < 0.02).astype(np.int64)
    queries, visited = ball_tree.Queries(wanted, 10), []
    offer = queries.offer
    queries.offer = lambda q, scores, names: (visited.append(len(names)), offer(q, scores, names))
    tree.search(queries)
    dense = np.zeros((n, size), np.int64)
    dense[np.repeat(np.arange(n), many), at] = values
    for q, scores in enumerate((dense @ wanted).T):
        assert queries.best[q] == sorted((-int(s), i) for i, s in enumerate(scores) if s > 0)[:10]
    assert sum(visited) < n * 8 / 2


# Fingerprints

def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(marks):
    """Least id that links between (id, bits) lead to, by plain search."""
    root = {i: i for i, _ in marks}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for (i, x), (j, y) in itertools.combinations(marks, 2):
        if (x ^ y).bit_count() <= 4:
            a, b = sorted((find(i), find(j)))
            root[b] = a
    return {i: find(i) for i in root}


def test_fingerprints_and_components(docs, rows):
    marks = [(i, plain_fingerprint(t)) for i, t in rows]
    least = components(marks)
    assert len(set(least.values())) < len(set(x for _, x in marks))
    out = fingerprints.fingerprint_classes(docs)
    assert sorted(map(tuple, out.collect())) == [(i, f"{x:016x}", least[i]) for i, x in sorted(marks)]


def test_spark_and_python_hash_shingles_alike(spark):
    texts = ["the and of ing", "Straße É 🙂", ""]
    frame = spark.createDataFrame([(t,) for t in texts], "t string").select("t", F.xxhash64("t").alias("h"))
    assert {r["t"]: r["h"] % 2 ** 64 for r in frame.collect()} == {t: xxhash.xxh64_intdigest(t.encode(), 42) for t in texts}


def test_every_close_pair_shares_a_chain(spark):
    rng = random.Random(7)
    pairs = []
    for _ in range(3000):
        x = rng.getrandbits(64)
        pairs.append((x, x ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4)))))
    signed = [tuple(v - (v >> 63 << 64) for v in p) for p in pairs]
    frame = spark.createDataFrame(signed, "x long, y long").select(
        fingerprints.chain_keys(F.col("x")).alias("x"), fingerprints.chain_keys(F.col("y")).alias("y"))
    shared = F.exists("x", lambda a: F.exists("y", lambda b: (a["chain"] == b["chain"]) & ~(a["guest"] & b["guest"])))
    assert frame.where(shared).count() == len(pairs)


def test_crowded_chain_is_dealt_into_tiles(spark, monkeypatch):
    rng = random.Random(9)
    base = rng.getrandbits(64)
    marks = sorted({base ^ sum(1 << b for b in rng.sample(range(26, 64), rng.randint(0, 9))) for _ in range(400)})
    monkeypatch.setattr(fingerprints, "meetings", lambda *a: tiles.meetings(*a, size=20))
    monkeypatch.setattr(fingerprints, "_fingerprints", lambda text: F.col(text).cast("long"))
    rows = [(i, str(x - (x >> 63 << 64))) for i, x in enumerate(marks)]
    out = fingerprints.fingerprint_classes(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["doc_id"]: r["component_id"] for r in out.collect()} == components(list(enumerate(marks)))


def test_fingerprints_of_an_empty_table(nothing):
    assert fingerprints.fingerprint_classes(nothing).count() == 0


# Spelling variants

def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def plain_variants(texts, times=2):
    counts = collections.Counter(w.translate(LOWER) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, n in counts.items():
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= times * n else None

    def root(w):
        return root(form[w]) if form[w] else w
    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def test_variants_equal_a_full_comparison(spark, docs, rows, monkeypatch):
    expected = plain_variants([t for _, t in rows])
    assert sum(1 for r in expected if r[1]) > 50 and any(r[1] != r[2] for r in expected if r[1])
    assert {tuple(r) for r in spelling_variants.spelling_variants(docs).collect()} == expected
    # The same with groups dealt into many small tiles.
    monkeypatch.setattr(spelling_variants, "meetings", lambda rows, group, by, size: tiles.meetings(rows, group, by, 7))
    assert {tuple(r) for r in spelling_variants.spelling_variants(docs).collect()} == expected


def test_prefix_and_suffix_find_single_edits():
    rng = random.Random(3)
    words = np.array(sorted({"".join(rng.choices("abé", k=rng.randint(1, 6))) for _ in range(400)}), object)
    near, _ = spelling_variants.one_edit_apart(words)
    assert near.tolist() == [[one_edit(a, b) for b in words] for a in words]


def test_variants_of_texts_without_words(spark, nothing):
    assert spelling_variants.spelling_variants(nothing).count() == 0
    assert spelling_variants.spelling_variants(spark.createDataFrame([(1, None), (2, "12 ??")], "doc_id long, text string")).count() == 0
