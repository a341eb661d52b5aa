"""Keyword resolution: trend-feed titles, the manual fallback list, and the
per-run choice between them.

Keyword lists stay arrays until the end: order-preserving distinct
(``array_distinct``) and the per-run limit (``slice``) are evaluated inside each
row, so resolving keywords needs no shuffle beyond the joins that bring a run,
its feed and its region's settings together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vidmart.functions.text import strip_unicode
from vidmart.schemas import FEED_XML

# The keyword source value that selects the trend feed; any other value
# selects the manual list.
FEED_SOURCE = "google_trends_rss"

_XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "ignoreSurroundingSpaces": "false",
}
#: What may stand before a document's root and nowhere else.
_PROLOG = r"^\uFEFF?(<\?xml\s[^>]*\?>)?\s*(<!DOCTYPE[^>\[]*>)?"


def _clean_list(items: Column) -> Column:
    """Strip each element of Unicode white space and drop empty or null ones."""
    return F.filter(F.transform(items, lambda x: strip_unicode(x)),
                    lambda x: x.isNotNull() & (x != ""))


def _feed_titles(payload: str) -> Column:
    """The first title of each item of a feed; null unless the payload is one XML document with the root ``rss``."""
    inside = F.concat(F.lit("<feed>"), F.regexp_replace(payload, _PROLOG, ""), F.lit("</feed>"))
    feed = F.from_xml(inside, FEED_XML, _XML_OPTIONS)
    alone = (feed["_corrupt_record"].isNull() & feed["_VALUE"].isNull() & feed["xs_any"].isNull() & (F.size(feed["rss"]) == 1))
    items = F.flatten(F.transform(feed["rss"][0]["channel"], lambda channel: F.coalesce(channel["item"], F.array())))
    return F.when(alone, F.transform(items, lambda item: F.array_join(F.get(item["title"], F.lit(0))["_VALUE"], "")))


def feed_keyword_lists(feeds: DataFrame) -> DataFrame:
    """(batch_id, geo, keywords): kept item titles of each landed feed, in document order.

    Only ``item`` elements directly under ``rss/channel`` count, and of a title only its own text, not that of
    elements inside it.  A payload that is not one well-formed XML document, or has no channel, gives an
    empty list.  Feeds landed twice are identical copies; they are parsed first and the small
    title lists are deduplicated afterwards.
    """
    titles = feeds.select("batch_id", "geo", _clean_list(_feed_titles("payload")).alias("keywords"))
    return (titles.withColumn("keywords", F.coalesce("keywords", F.array().cast("array<string>")))
            .dropDuplicates(["batch_id"]))


def feed_keywords(feeds: DataFrame) -> DataFrame:
    """One row per kept feed title: batch_id, geo, pos (0-based among kept), keyword."""
    return (feed_keyword_lists(feeds)
            .select("batch_id", "geo", F.posexplode("keywords").alias("pos", "keyword")))


def manual_keyword_lists(settings: DataFrame) -> DataFrame:
    """(geo, keywords): the region's fallback list as an ordered, distinct list.

    The source text is ``fallback_csv`` unless it is null or empty, else
    ``search_keyword``.  It is split on every comma (no quoting), pieces are
    stripped, empty pieces dropped and the first occurrence kept (case-sensitive).
    """
    source = F.when(F.col("fallback_csv").isNotNull() & (F.col("fallback_csv") != ""),
                    F.col("fallback_csv")).otherwise(F.col("search_keyword"))
    pieces = F.array_distinct(_clean_list(F.split(source, ",", -1)))
    return settings.select("geo", F.coalesce(pieces, F.array().cast("array<string>")).alias("keywords"))


def manual_keywords(settings: DataFrame) -> DataFrame:
    """One row per distinct keyword per geo: geo, pos, keyword.  No limit here."""
    return (manual_keyword_lists(settings)
            .select("geo", F.posexplode("keywords").alias("pos", "keyword")))


def resolve_keywords(runs: DataFrame, feeds: DataFrame, settings: DataFrame) -> DataFrame:
    """Each run's ordered search keywords: batch_id, keyword_rank, keyword, from_feed.

    A run uses its feed when ``keyword_source`` is exactly the feed source and
    the feed yields a keyword; otherwise its region's manual list.  The two are
    never mixed.  The chosen list is deduplicated in order and cut to the run's
    ``keyword_limit``.
    """
    feed_lists = feed_keyword_lists(feeds).select("batch_id", F.col("keywords").alias("_feed"))
    manual_lists = manual_keyword_lists(settings).select("geo", F.col("keywords").alias("_manual"))
    joined = (runs.select("batch_id", "geo", "keyword_source", "keyword_limit")
              .join(feed_lists, "batch_id", "left")
              .join(manual_lists, "geo", "left"))
    use_feed = F.coalesce(
        (F.col("keyword_source") == F.lit(FEED_SOURCE)) & (F.size(F.col("_feed")) > 0), F.lit(False))
    chosen = F.when(use_feed, F.col("_feed")).otherwise(F.col("_manual"))
    limited = F.slice(F.array_distinct(chosen), 1, F.greatest(F.col("keyword_limit"), F.lit(0)))
    return joined.select(
        "batch_id",
        F.posexplode(limited).alias("keyword_rank", "keyword"),
        use_feed.alias("from_feed"),
    )


def distinct_keywords(keywords: DataFrame) -> DataFrame:
    """Case-sensitive distinct of (geo, pos, keyword) rows keeping first-seen order.

    Each keyword keeps its first position; positions are renumbered from 0.
    For a table of keyword lists rather than rows, ``array_distinct`` does the
    same inside each row without a shuffle.
    """
    first = keywords.groupBy("geo", "keyword").agg(F.min("pos").alias("_first"))
    order = Window.partitionBy("geo").orderBy("_first")
    return first.select("geo", (F.row_number().over(order) - 1).alias("pos"), "keyword")


def first_keywords(keywords: DataFrame, keyword_limit: int = 10) -> DataFrame:
    """The first ``keyword_limit`` keywords per geo, taken after ``distinct_keywords``:
    geo, keyword, keyword_rank."""
    ranked = distinct_keywords(keywords)
    return (ranked.where(F.col("pos") < keyword_limit)
            .select("geo", "keyword", F.col("pos").cast("int").alias("keyword_rank")))
