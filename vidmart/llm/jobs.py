"""The operators applied to landed tables: ``job(spark, folder)`` returns the whole result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from vidmart.llm import (byte_pairs, decontamination, divergence, fingerprints, languages, mixing, neighbours,
                         pseudo_likelihood, repeats, resampling, shingle_join, url_filters)
from vidmart.llm.storage import read_table

URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"),
             ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document after encoding and decoding it."""
    return byte_pairs.encode_and_decode(read_table(spark, folder, "documents"), byte_pairs.read_ranks(),
                                        keep_tokens=False)


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of a version whose second half is replaced."""
    return fingerprints.compare_with_edits(read_table(spark, folder, "documents"))


def filter_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Rule and verdict of every crawled page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filters.filter_urls(read_table(spark, folder, "pages"), rules)


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a fixed quarter is held out of training."""
    docs = read_table(spark, folder, "documents")
    network = languages.fit_languages(docs.filter(~languages.held_out(F.col("doc_id"))))
    found = languages.predict_languages(docs, network)
    return found.select("doc_id", languages.held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document enters a mix of sources weighted 1, 2, 3 in turn."""
    return mixing.mix_sources(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth embedding."""
    vectors = read_table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.filter(F.col("vec_id") % 100 == 0))


def group_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return shingle_join.similar_groups(read_table(spark, folder, "documents"))


def remove_repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without long strings that occur more than once."""
    return repeats.remove_repeats(read_table(spark, folder, "documents"))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How likely a language model trained on the collection finds every document."""
    return pseudo_likelihood.score_texts(read_table(spark, folder, "documents"))


def draw_benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn so that those that look like the benchmark's texts come first."""
    return resampling.resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is text of benchmark items, and of which."""
    found = decontamination.with_leaks(read_table(spark, folder, "documents").select("doc_id", "text"),
                                       read_table(spark, folder, "benchmark"))
    items = F.array_join(F.array_sort("leaks.items"), ",")
    return found.select("doc_id", "leaks.n_words", decontamination.n_hit().alias("n_hit"),
                        F.size("leaks.items").cast("long").alias("n_items"), F.sha2(items, 256).alias("items_sha256"),
                        (F.size("leaks.hits") > 0).alias("contaminated"))


def audit_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Distances between the sources of each language, and the terms typical of each."""
    return divergence.source_divergence(read_table(spark, folder, "documents"))
