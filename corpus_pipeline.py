"""From raw documents to an encoded training mix, in five stages.

Each stage takes all documents that the one before it kept.  ``run`` applies
them in order and writes the documents in between to the cluster's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from vidmart.llm import byte_pairs, languages, mixing, repeats, shingle_join
from vidmart.llm.storage import read_table, written

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
#: Texts of at least so many characters must resemble one language at least so much; shorter ones say too little.
JUDGED_CHARS, LEAST_LIKENESS = 512, 0.45
#: Bytes of the shortest repeated string to cut: with blanks, 50 words take more than that in all but the tersest texts.
REPEATED_BYTES = 200
#: Words that an encoding worker remembers: few, as the memory of its executor also serves the stages before.
REMEMBERED_WORDS = 50_000


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are in no language; give unlabelled ones their predicted language.

    These are texts without any letter, and longer ones that resemble no language more than the others
    together, such as mixtures or many texts of one word over and over.
    Without labelled documents there is nothing to predict from, and ``lang`` stays null.
    """
    network = languages.fit_languages(docs)
    if network is None:
        return docs.filter(languages.has_letter(F.col("text"))).select(COLUMNS)
    found = docs.select(*COLUMNS, languages.language_of(F.col("text"), network, spark).alias("found"))
    known = (F.col("found.score") >= LEAST_LIKENESS) | (F.length("text") < JUDGED_CHARS)
    return (found.filter((F.col("found.lang_pred") != languages.UNDETERMINED) & known)
            .withColumn("lang", F.coalesce("lang", "found.lang_pred")).select(COLUMNS))


def with_row_keys(docs: DataFrame) -> DataFrame:
    """Add ``row``, which differs for every row: the id if all rows have one of their own, else a number."""
    rows, ids = docs.agg(F.count("*"), F.countDistinct("doc_id")).first()
    if rows == ids:
        return docs.withColumn("row", F.col("doc_id"))
    return written(docs.withColumn("row", F.monotonically_increasing_id()), "corpus-rows")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near-duplicates: the one with the smallest id.

    Repeated rows of one id are near-duplicates like any others.  A row without an id is
    kept unless its group has one with an id or another without.
    """
    rows = with_row_keys(docs.select(COLUMNS))
    groups = shingle_join.similar_groups(rows.select(F.col("row").alias("doc_id"), "text"))
    members = groups.select(F.col("doc_id").alias("row"), "component_id").join(rows.select("row", "doc_id"), "row")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))
    kept = members.groupBy("component_id").agg(first.alias("first")).select("first.row")
    return rows.join(kept, "row", "left_semi").select(COLUMNS)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut long strings that occur more than once out of all texts; drop texts of which nothing is left."""
    rest = repeats.with_rest(docs.select(COLUMNS), REPEATED_BYTES).withColumn("text", F.col("rest.text"))
    return (rest.filter(F.length("text") > 0).withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS))


def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents until every source has its share."""
    return mixing.mixed_documents(docs.select(COLUMNS))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document of the mix."""
    return byte_pairs.encode_and_decode(docs, byte_pairs.read_ranks(), remembered=REMEMBERED_WORDS)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_similar),
    ("repeated_text", cut_repeated_text),
    ("source_mix", mix_by_source),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), f"corpus-{name}")
    return docs
