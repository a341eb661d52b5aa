"""The stages from raw documents to a training mix, on small collections with odd rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def long_text(name):
    return " ".join(f"{name}{i}" for i in range(90))


def stored(spark, folder, rows):
    frame = spark.createDataFrame([(i, t, lang, "s", len(t or "")) for i, t, lang in rows], SCHEMA)
    frame.write.parquet(f"{folder}/documents.parquet")
    return str(folder)


def test_repeated_rows_and_rows_without_id_reach_the_mix(spark, tmp_path):
    # Made-up texts: 1 is there twice, two different ones have no id, and one of those is there twice.
    rows = [(1, long_text("river"), "en"), (1, long_text("river"), "en"), (2, long_text("garden"), "en"),
            (None, long_text("mountain"), "en"), (None, long_text("window"), "en"), (None, long_text("window"), "en")]
    encoded = corpus_pipeline.run(spark, stored(spark, tmp_path, rows)).collect()
    assert sorted(bytes(r.decoded).decode() for r in encoded) == sorted({text for _, text, _ in rows})


def test_collection_without_labels_keeps_its_texts(spark):
    docs = spark.createDataFrame([(1, "the river", None, "s", 9), (2, "12 !", None, "s", 4), (3, None, None, "s", 0)], SCHEMA)
    rows = corpus_pipeline.keep_known_languages(spark, docs, "").collect()
    assert [(r.doc_id, r.text, r.lang) for r in rows] == [(1, "the river", None)]


def test_only_texts_in_no_language_are_rejected(spark):
    docs = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.01/documents.parquet")
    # A made-up text with an equal share of every language, so that none fits it.
    parts = (docs.filter("lang is not null and n_chars > 1024").groupBy("lang")
             .agg(F.substring(F.min_by("text", "doc_id"), 1, 1024).alias("part")))
    mixed = parts.agg(F.lit(-1).cast("long").alias("doc_id"), F.concat_ws(" ", F.collect_list("part")).alias("text"),
                      F.lit(None).cast("string").alias("lang"), F.lit("s").alias("source"), F.lit(4096).cast("long").alias("n_chars"))
    kept = corpus_pipeline.keep_known_languages(spark, docs.select(mixed.columns).union(mixed), "")
    words = F.split("text", " ")
    varied = F.size(F.array_distinct(words)) > 0.2 * F.size(words)
    assert kept.filter("doc_id = -1").isEmpty()
    assert kept.filter(varied).count() == docs.filter(varied & F.col("text").rlike(r"\p{L}")).count()


def test_short_passage_shared_by_texts_is_cut(spark):
    # Made-up texts around one passage of 55 words and less than 400 bytes.
    passage = " ".join(f"w{i:03}" for i in range(55))
    rows = [(i, f"{long_text(name)} {name} {passage} {name} {long_text(name + 'side')}", "en", "s", 0) for i, name in enumerate(("lake", "moor"))]
    kept = corpus_pipeline.cut_repeated_text(spark, spark.createDataFrame(rows, SCHEMA), "").orderBy("doc_id").collect()
    assert [r.text for r in kept] == [text.replace(f" {passage} ", "") for _, text, *_ in rows]
