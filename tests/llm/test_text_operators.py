"""The text operators against plain Python versions of what they promise, on
small rows made up for the tests."""

import collections
import hashlib
import itertools
import math
import os
import random
import re
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from rosterline.llm import (decontamination, gated_network, language_id, language_model, mixing,
                            near_duplicates, perspectives, quality_rules, repeated_text, sharding,
                            suffix_sort, token_counts)

SCHEMA = "doc_id long, text string, lang string, source string, size long, shard int, found string, score double"
SYLLABLES = {"en": "the and ing tion of ed er th wh ly".split(), "de": "der und sch keit ung ein ö lich ver ß".split(),
             "fr": "le eau oux que è ê tion ment les ou".split(), "es": "ción los ñ que ar ez mente el do ía".split()}


def sentence(rng, lang="en", n=80):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Invented texts: ordinary ones, exact and near copies, a shared passage, and odd ones."""
    rng = random.Random(5)
    out = [(i, sentence(rng, lang, rng.randint(60, 200)), lang, f"s{i % 4}")
           for i, lang in enumerate(itertools.islice(itertools.cycle(SYLLABLES), 80))]
    passage = sentence(rng, n=30)
    out += [(100 + i, sentence(rng, n=60) + "\n" + passage + "\n" + sentence(rng, n=60), "en", "s0") for i in range(6)]
    out += [(110, out[3][1], "es", "s1"), (111, out[3][1], None, None)]
    for i in range(8):  # a chain of near copies
        words = out[8][1].split()
        words[5 + 7 * i] = "changed"
        out.append((120 + i, " ".join(words), "en", "s2"))
    out += [(130, None, "en", "s0"), (131, "", None, "s0"), (132, " \n\t ", "en", None), (133, "12 34 !!", "de", "s3"),
            (134, "a" * 5000, "en", "s3"), (135, sentence(rng, n=30_000), "en", "s3"), (136, "one two", "en", "s3"),
            (137, "one two", "en", "s3"), (138, "🙂 é　ß ' 're <|endoftext|> it's", None, "s1")]
    return out


@pytest.fixture(scope="module")
def docs(spark, rows):
    # The last four columns clash with names that operators use.
    return spark.createDataFrame([(*r, 7, 7, "x", 7.0) for r in rows], SCHEMA).repartition(4).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_near_duplicate_classes(docs, rows, nothing):
    sets, parent = {}, {r[0]: r[0] for r in rows}

    def root(x):
        return x if parent[x] == x else root(parent[x])

    for i, text, *_ in rows:
        w = words((text or "").lower())
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            x, y = sorted((root(a), root(b)))
            parent[y] = x
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert found == {i: root(i) for i in sets}
    kept = near_duplicates.one_of_each_class(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == set(found.values())
    assert near_duplicates.near_duplicate_classes(nothing).count() == 0


def test_texts_that_repeat_themselves_differently_stay_linked(spark):
    rng = random.Random(9)
    rows = []
    for i in range(40):  # invented texts in pairs: the second repeats half of its words many times
        body = sentence(rng, n=100)
        half = " ".join(body.split()[:50])
        rows += [(2 * i, body), (2 * i + 1, body + (" " + half) * 20)]
    found = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["doc_id"]: r["class_id"] for r in found.collect()} == {i: i - i % 2 for i in range(80)}


def test_signatures_agree_as_often_as_weighted_sets_overlap():
    rng = np.random.default_rng(3)
    elements = rng.integers(0, 2 ** 63, 400, dtype=np.uint64)
    x, y = rng.uniform(1, 5, 400), rng.uniform(1, 5, 400)
    one = np.zeros(400, int)
    a, b = (near_duplicates.signatures(elements, w, one, 1, k=4000) for w in (x, y))
    assert abs((a == b).mean() - np.minimum(x, y).sum() / np.maximum(x, y).sum()) < 0.04


def test_fine_sketches_lose_no_link():
    rng = np.random.default_rng(4)
    sets = []
    for _ in range(60):  # pairs of sets that share 80 of 100 elements
        x = rng.integers(-2 ** 62, 2 ** 62, 100)
        sets += [x[:90], x[10:]]
    rows = pd.DataFrame({"id": range(120), "set": sets})
    fine = np.stack(pd.concat(near_duplicates._sketch_finely(iter([rows])))["fine"].to_list())
    differing = np.unpackbits((fine[::2] ^ fine[1::2]).view(np.uint8), axis=1).sum(1)
    assert differing.max() <= near_duplicates.MOST_FINE_DIFFERING
    assert abs(differing.mean() - 0.1 * near_duplicates.FINE_COORDINATES) < 10


def test_benchmark_items_are_found_with_edits(spark, docs, rows, nothing):
    rng = random.Random(9)
    items = {i: sentence(rng, n=25) for i in range(5)}
    edited = {i: t.upper() if i == 1 else t.replace(" ", "  \n", 3) if i == 2 else t[:40] + "x" + t[42:] for i, t in items.items()}
    planted = [(200 + i, f"{rows[i][1]} {t} {rows[i + 1][1]}") for i, t in edited.items()]
    table = spark.createDataFrame([*items.items(), (7, None), (8, "the")], "item_id long, text string")
    more = docs.select("doc_id", "text").union(spark.createDataFrame(planted, "doc_id long, text string"))
    found = decontamination.benchmark_leaks(more, table).collect()
    word = {i for i, text, *_ in [*rows, *planted] if re.search(r"\bthe\b", (text or "").lower())}
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(200 + i, i) for i in items} | {(i, 8) for i in word}
    table, found = table.where("item_id <> 8"), [r for r in found if r["item_id"] != 8]
    texts = dict(planted)
    for r in found:
        assert texts[r["doc_id"]][r["start"]:r["end"]].split()[3:] == edited[r["item_id"]].split()[3:]
    small_blocks = decontamination.find_items(more, table, block_chars=200).where(F.size("found") > 0)
    assert small_blocks.count() == len(items)
    assert decontamination.without_leaks(docs, table).columns == [c for c in docs.columns if c != "found"]
    assert decontamination.benchmark_leaks(nothing, table).count() == 0
    assert decontamination.benchmark_leaks(docs, table.limit(0)).count() == 0


def test_short_items_stand_between_word_borders(spark):
    # Invented questions and texts.
    items = {1: "What is 2+2? Answer: four", 2: "zebra", 3: "a b", 4: "(x)", 5: " ", 6: None, 7: "is that so? yes it is"}
    texts = {1: "They ask: WHAT is 2+2?  Answer: four.", 2: "What is 2+2? Answer: fourteen", 3: "zebras, and a zebra", 4: "zebras",
             5: "ba b a bc", 6: "f(x)=a b", 7: "", 8: None, 9: "a b", 10: "is that so? yes it iss; is that so? yes it is"}
    found = decontamination.benchmark_leaks(spark.createDataFrame(list(texts.items()), "doc_id long, text string"),
                                            spark.createDataFrame(list(items.items()), "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(1, 1), (3, 2), (6, 3), (6, 4), (9, 3), (10, 7)}


def least_edits(item, text):
    """The fewest edits that turn the item into some part of the text."""
    row = [0] * (len(text) + 1)
    for i, ch in enumerate(item, 1):
        before, row = row, [i]
        for j, other in enumerate(text, 1):
            row.append(min(before[j - 1] + (ch != other), before[j] + 1, row[-1] + 1))
    return min(row)


def test_search_equals_a_plain_aligner():
    rng = random.Random(6)
    items = [(i, sentence(rng, n=rng.randint(8, 25))) for i in range(12)]
    index = decontamination.ItemIndex(items, 0.08)
    for _ in range(60):
        i, text = rng.choice(items)
        inside = list(text)
        for _ in range(rng.randint(0, 12)):
            at = rng.randrange(len(inside))
            inside[at:at + rng.randint(0, 1)] = rng.choice(["", "#", "##"])
        whole = sentence(rng, n=rng.randint(0, 9)) + " " * rng.randint(0, 1) + "".join(inside) + sentence(rng, n=rng.randint(0, 9))
        folded = "".join(map(chr, decontamination.fold(whole)[0]))
        expected = {}
        for k, (name, item) in enumerate(items):
            edits = least_edits("".join(map(chr, index.items[k])), folded)
            if edits <= index.budget[k] and not index.exact[k]:
                expected[name] = edits
        assert {n: e for n, _, _, e in index.search(whole) if not index.exact[n]} == expected


def test_a_language_made_of_copies_is_learned(spark):
    rng = random.Random(8)
    rows = [(sentence(rng, "en"), "en") for _ in range(60)] + [(sentence(rng, "de"), "de")] * 60
    docs = spark.createDataFrame(rows, "text string, lang string")
    assert set(language_id.fit(docs, per_language=3).families.classes) <= {"en", "de", *language_id.FAMILIES}
    model = language_id.fit(docs, per_language=3)
    assert set(model.predict([sentence(rng, "de"), sentence(rng, "en")])[0]) == {"de", "en"}


def test_learning_does_not_depend_on_partitions(spark):
    rng = random.Random(4)
    pairs = {w: rng.choice("der und sch keit ung ein ö lich".split()) for w in "the and ing tion of ed er th".split()}
    docs = [(i, " ".join(f"{w} {pairs[w]}" for w in rng.choices(list(pairs), k=60))) for i in range(300)]
    gains = []
    for n in (1, 16):
        frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(n)
        gains.append(language_model.score_documents(frame).where("held_out").agg(F.sum(F.col("score") - F.col("base_score"))).first()[0])
    assert min(gains) > 0 and max(gains) < 1.2 * min(gains)


def plain_perspectives(turns, per_part=None):
    """(conversation, speaker, part) -> (turns, text, what the speaker says)."""
    dialogues = {}
    for conv, turn, role, text in turns:
        part = 0 if per_part is None else None if turn is None else turn // per_part
        dialogues.setdefault((conv, part), []).append((turn, role, text))
    out = {}
    for (conv, part), said in dialogues.items():
        said.sort(key=lambda t: [(v is not None, v) for v in t])
        for speaker in {role for c, _, role, _ in turns if c == conv} - {None, "system"}:
            text, own = "", []
            for _, role, words in said:
                text += ("<|assistant|>" if role == speaker else "<|system|>" if role == "system"
                         else f"<|user name={role or 'unknown'}|>") + "\n"
                end = len(text) + len(words or "") + len(perspectives.END)
                own += [(len(text), end)] if role == speaker else []
                text += (words or "") + perspectives.END
            out[conv, speaker, part] = (len(said), text, own)
    return out


@pytest.mark.parametrize("per_part", [None, 256])
def test_every_participant_becomes_the_assistant(spark, per_part):
    # Invented chats: odd ones, and a long one of five speakers.
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", "Hello"), (1, 3, "ann", None),
             (1, 300, "bob", "Bye"), (2, 0, None, "nobody"), (3, 0, "ann", "x"), (3, 0, "ann", "x"), (3, None, "é🙂", "🙂"),
             (4, 0, "system", "alone"), (None, 5, "ann", "lost"), (None, 5, None, None)]
    rng = random.Random(9)
    turns += [(5, i, rng.choice(["a", "bb", "ccc", None, "system"]), "w " * rng.randint(0, 5)) for i in range(3000)]
    frame = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string").repartition(5)
    rows = perspectives.rotate(frame, per_part).collect()
    found = {(r["conv_id"], r["speaker"], r["part"]): (r["n_turns"], r["text"], [tuple(s) for s in r["mask"]]) for r in rows}
    assert len(found) == len(rows) and found == plain_perspectives(turns, per_part)
    assert perspectives.rotate(frame.limit(0), per_part).count() == 0


def test_token_counts_equal_the_library(docs, rows, nothing):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(path)
    rng = random.Random(1)
    texts = ["".join(rng.choices("aeslrvtmd' '\n\t.!09 éñ½汉🙂  THE", k=rng.randint(0, 60))) for _ in range(3000)]
    assert token_counts.count_tokens(texts, token_counts.transducer(path)) == [
        len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]
    found = {r["doc_id"]: (r["n_bytes"], r["n_tokens"], r["over_limit"]) for r in token_counts.token_counts(docs, path).collect()}
    for i, text, *_ in rows:
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert found[i] == (len((text or "").encode()), n, n > 1024)
    assert token_counts.token_counts(nothing, path).count() == 0


@pytest.mark.parametrize("alphabet", [b"a", b"ab", b"abcdefgh"])
def test_suffixes_are_sorted(alphabet):
    rng = random.Random(2)
    data = bytes(rng.choices(alphabet, k=1500)) * 2
    starts = np.arange(len(data) - 49)
    order, group = suffix_sort.sort_suffixes(np.frombuffer(data, np.uint8), starts, 50)
    keys = [data[i:i + 50] for i in order]
    assert keys == sorted(keys)
    assert all((a == b) == (g == h) for (a, b), (g, h) in zip(itertools.pairwise(keys), itertools.pairwise(group)))


@pytest.mark.parametrize("rows_per_batch,together", [(10_000, 60_000), (7, 5)])
def test_repeated_text_is_removed(spark, docs, rows, nothing, monkeypatch, rows_per_batch, together):
    # Small batches cut anchors, and runs of equal contexts, in many places.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows_per_batch))
    span_rows = repeated_text._span_rows
    monkeypatch.setattr(repeated_text, "_span_rows", lambda length: span_rows(length, together))
    found = {r["doc_id"]: r for r in repeated_text.remove_repeats(docs).collect()}
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    first = {}
    for i, text, *_ in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 49):
            gone[at:at + 50] |= first.setdefault(data[at:at + 50], i) < i
        kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        assert (found[i]["n_bytes"], found[i]["n_removed"], found[i]["n_spans"]) == (len(data), gone.sum(), spans)
        assert bytes(found[i]["kept"]) == kept and found[i]["kept_sha256"] == hashlib.sha256(kept).hexdigest()
    assert repeated_text.remove_repeats(nothing).count() == 0



def test_quality_measures_and_verdicts(docs, rows, nothing):
    found = {r["doc_id"]: r for r in quality_rules.judge(docs).collect()}
    for i, text, *_ in rows:
        w, lines, seen = words(text), 0, set()
        times = collections.Counter(zip(w, w[1:], w[2:]))
        again = {k for j in range(len(w) - 2) if times[tuple(w[j:j + 3])] > 1 for k in (j, j + 1, j + 2)}
        for line in (text or "").split("\n"):
            if words(line):
                lines += line in seen
                seen.add(line)
        r = found[i]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), lines, len(again))
        assert r["base_failed"] == (len(w) < 50 or 100 * len(again) > 50 * len(w))
        assert not (r["base_failed"] and r["kept"])
    strict = quality_rules.judge(docs, rules=[quality_rules.Rule("mean_word_length", 1000, None)])
    assert strict.where("kept").count() == 0
    assert quality_rules.judge(nothing).count() == 0


def test_shards_are_gapless_and_grow_by_moving_into_the_new_one(docs, rows, nothing):
    found = sharding.shard_manifest(docs).collect()
    assert sorted(r["doc_id"] for r in found) == sorted(r[0] for r in rows)
    slots = collections.defaultdict(list)
    texts = {r[0]: r[1] or "" for r in rows}
    for r in found:
        slots[r["shard"]].append(r["slot"])
        assert r["grown_shard"] in (r["shard"], 24)
        assert r["text_crc32"] == zlib.crc32(texts[r["doc_id"]].encode())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    key = lambda r: (r["doc_id"], r["shard"], r["slot"])
    assert sorted(map(key, found)) == sorted(map(key, sharding.shard_manifest(docs.repartition(3)).collect()))
    doubled = sharding.shuffle_into_shards(docs.union(docs), n_shards=3, bucket_bytes=10_000)
    assert doubled.count() == 2 * len(rows) == doubled.select("shard", "slot").distinct().count()
    assert sharding.shuffle_into_shards(nothing).count() == 0


def test_written_shards_hold_every_row(spark, docs, rows, tmp_folder):
    sharding.write_shards(sharding.shuffle_into_shards(docs, 4), f"{tmp_folder}/shards")
    assert spark.read.parquet(f"{tmp_folder}/shards").count() == len(rows)


def test_mixture_meets_targets(docs, rows, nothing):
    found = mixing.mixture_plan(docs).collect()
    assert len(found) == len(rows)
    sizes, taken, target = collections.Counter(), collections.Counter(), {}
    for r in found:
        assert 0 <= r["taken"] <= 3 * r["size"]
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
    # Share by weight, again and again, until no source is above its cap.
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: 1 + i % 3 for i, s in enumerate(order)}
    expected, free = {}, set(order)
    while True:
        left = sum(sizes.values()) - sum(expected.values())
        shares = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s for s in free if shares[s] > 3 * sizes[s]}
        if not over:
            expected |= shares
            break
        expected |= {s: 3.0 * sizes[s] for s in over}
        free -= over
    for s in order:
        assert target[s] == pytest.approx(expected[s]) and abs(taken[s] - target[s]) <= 1
    assert mixing.mixed_documents(docs).columns == docs.columns
    assert mixing.mixture_plan(nothing).count() == 0


def test_scores_rest_on_exact_counts_and_beat_them(docs, rows, nothing):
    found = {r["doc_id"]: r for r in language_model.score_documents(docs).collect()}
    counts = collections.Counter()
    for i, text, *_ in rows:
        if zlib.crc32(str(i).encode()) % 7 != 2:
            counts.update([*language_model.tokens(text), b""])
    total, kinds = sum(counts.values()), len(counts)
    for i, text, *_ in rows:
        w, r = [*language_model.tokens(text), b""], found[i]
        base = sum(math.log10((counts[x] + 1) / (total + kinds + 1)) for x in w)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(w), sum(counts[x] > 0 for x in w), total)
        assert r["base_score"] == pytest.approx(base) and r["score"] < 0
    assert sum(r["score"] for r in found.values()) > sum(r["base_score"] for r in found.values())
    assert language_model.score_documents(nothing).count() == 0


def test_network_gives_proper_probabilities_and_learns():
    rng = np.random.default_rng(0)
    text = np.tile(np.array([2, 3, 4, 5, 0], np.int16), 4000)  # only context tells what comes next
    p = gated_network.initial(np.bincount(text, minlength=16).astype(float), 4)
    state = rng.normal(size=(1, gated_network.HIDDEN)).astype(np.float32)
    every, _ = gated_network.output(p, np.repeat(state, 16, 0), np.arange(16))
    assert np.exp(every).sum() == pytest.approx(1)
    document = [text[:5]]
    before = gated_network.log_likelihoods(p, document)[0]
    gated_network.train(p, text, lanes=16)
    assert gated_network.log_likelihoods(p, document)[0] > before / 4


def test_languages(docs, rows, nothing):
    found = {r["doc_id"]: r for r in language_id.language_predictions(docs).collect()}
    ordinary = [r for r in rows if r[0] < 80]
    assert all(found[i]["lang_pred"] == lang for i, _, lang, _ in ordinary)
    assert all(found[i]["lang_pred"] == "und" for i in (130, 131, 132, 133))
    assert all(0 <= r["score"] <= 1 and r["held_out"] == (zlib.crc32(str(i).encode()) % 5 == 0) for i, r in found.items())
    assert language_id.language_predictions(nothing).count() == 0
