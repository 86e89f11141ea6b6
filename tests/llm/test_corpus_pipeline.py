"""Stages of the corpus pipeline on small made-up rows."""

from __future__ import annotations

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string"


def test_missing_languages_are_filled(spark):
    english, german = "the cat sat on the mat with this thing", "der Hund und die Katze schlafen nicht"
    rows = [(i, f"{text} {i}", lang, "web") for i in range(20) for text, lang in [((english, "en"), (german, "de"))[i % 2]]]
    rows += [(100, english, None, "web"), (101, german, None, "web"), (102, english, "fr", "web"), (103, "123", None, "web"),
             (None, german, None, "web"), (100, german, None, "web")]
    docs = spark.createDataFrame(rows, COLUMNS)
    found = corpus_pipeline.in_known_languages(spark, docs, "").where("doc_id >= 100 OR doc_id IS NULL").collect()
    assert sorted((r.doc_id or 0, r.lang) for r in found) == [(0, "de"), (100, "de"), (100, "en"), (101, "de"), (102, "fr")]


def test_repeated_and_missing_ids(spark):
    texts = ["red apples grow on old trees", "nine ships left the cold harbour", "a quiet road leads to the mill"]
    rows = [(1, texts[0]), (1, texts[0]), (2, texts[1]), (2, texts[1].upper()), (None, texts[2]), (None, texts[2]),
            (None, texts[0]), (None, "seven lamps burn in the hall")]
    docs = spark.createDataFrame([(i, text, "en", "web") for i, text in rows], COLUMNS)
    for stage in (corpus_pipeline.without_copies, corpus_pipeline.without_near_copies):
        docs = stage(spark, docs, "").checkpoint()
        found = sorted((r.doc_id or 0, r.text.lower()) for r in docs.collect())
        assert found == sorted([(0, texts[2]), (0, "seven lamps burn in the hall"), (1, texts[0]), (2, texts[1])])
