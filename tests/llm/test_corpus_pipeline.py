import random

import corpus_pipeline

# Invented texts: words made of a few syllables of each language.
SYLLABLES = {"en": "the and ing tion of ed er th wh ly", "de": "der und sch keit ung ein lich ver",
             "el": "και την ους των εις ματα στο"}


def kept_by_language(spark, labelled):
    rng = random.Random(3)
    texts = [(lang, " ".join("".join(rng.choices(s.split(), k=2)) for _ in range(80)))
             for lang, s in SYLLABLES.items() for _ in range(20)] + [("none", "12 34 !!"), ("none", None)]
    rows = [(i, text, lang if lang in labelled else None, lang) for i, (lang, text) in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, truth string")
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert kept.columns == docs.columns
    return {r["truth"]: r["count"] for r in kept.groupBy("truth").count().collect()}


def test_without_labels_every_text_with_a_letter_stays(spark):
    assert kept_by_language(spark, []) == {"en": 20, "de": 20, "el": 20}


def test_texts_in_no_learned_language_go(spark):
    assert kept_by_language(spark, ["en", "de"]) == {"en": 20, "de": 20}
    assert kept_by_language(spark, ["en"]) == {"en": 20}


def test_stages_keep_clean_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    out = corpus_pipeline.run(spark, folder)
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    assert out.columns == [*documents.columns, "shard", "slot"]
    assert 0 < out.select("doc_id").distinct().count() <= documents.count()
