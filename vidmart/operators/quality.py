"""Data-quality checks: warehouse keys and references, raw-table accounting,
channel renames and replayed batches.  Each check is one lazy DataFrame."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vidmart.operators.clean import has_valid_metrics, is_complete


def _rows(pairs: list[tuple[str, str, Column]]) -> Column:
    """An array of (table_name, rule, violations) structs for ``inline``."""
    return F.array(*[F.struct(F.lit(t).alias("table_name"), F.lit(r).alias("rule"),
                              F.coalesce(v, F.lit(0)).cast("bigint").alias("violations"))
                     for t, r, v in pairs])


def _table_key_checks(df: DataFrame, table: str, keys: list[str], nullable: list[str]) -> DataFrame:
    """Duplicate keys and null counts of one table in a single aggregation pass."""
    per_key = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in nullable],
    )
    keys_present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    summary = per_key.agg(
        F.count_if((F.col("_n") > 1) & keys_present).alias("duplicate_key"),
        *[F.sum(f"_null_{c}").alias(f"null_{c}") for c in nullable],
    )
    pairs = [(table, "duplicate_key", F.col("duplicate_key"))]
    pairs += [(table, f"null_{c}", F.col(f"null_{c}")) for c in nullable]
    return summary.select(F.inline(_rows(pairs)))


def key_violations(star: dict[str, DataFrame]) -> DataFrame:
    """Twelve rows: duplicate primary keys and nulls in key and required columns."""
    parts = [
        _table_key_checks(star["dim_channel"], "dim_channel", ["channel_id"], ["channel_id", "channel_name"]),
        _table_key_checks(star["dim_keyword"], "dim_keyword", ["keyword_name"], ["keyword_name"]),
        _table_key_checks(star["fact_video"], "fact_video", ["video_id"],
                          ["video_id", "channel_id", "publish_date"]),
        _table_key_checks(star["bridge_video_keyword"], "bridge_video_keyword",
                          ["video_id", "keyword_name"], ["video_id", "keyword_name"]),
    ]
    return reduce(DataFrame.unionByName, parts)


def _orphans(child: DataFrame, key: str, parent: DataFrame, parent_key: str, table: str, rule: str) -> DataFrame:
    """Child rows whose non-null reference matches no parent key.

    The child is first reduced to one row per reference value (with its row
    count), so the anti join moves one row per value however skewed the child is.
    """
    per_value = child.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    parents = parent.select(F.col(parent_key).alias(key))
    missing = per_value.join(parents, key, "left_anti")
    return missing.agg(F.sum("_n").alias("_v")).select(F.inline(_rows([(table, rule, F.col("_v"))])))


def foreign_key_violations(star: dict[str, DataFrame]) -> DataFrame:
    """Three rows: fact to channel, bridge to fact and bridge to keyword orphans."""
    return reduce(DataFrame.unionByName, [
        _orphans(star["fact_video"], "channel_id", star["dim_channel"], "channel_id",
                 "fact_video", "channel_fk"),
        _orphans(star["bridge_video_keyword"], "video_id", star["fact_video"], "video_id",
                 "bridge_video_keyword", "video_fk"),
        _orphans(star["bridge_video_keyword"], "keyword_name", star["dim_keyword"], "keyword_name",
                 "bridge_video_keyword", "keyword_fk"),
    ])


def star_violations(star: dict[str, DataFrame]) -> DataFrame:
    """All fifteen key and reference checks of a star schema."""
    return key_violations(star).unionByName(foreign_key_violations(star))


def raw_quality_report(raw: DataFrame) -> DataFrame:
    """Six rows accounting for every raw row.

    rows = copies + incomplete + negative_counter + superseded + kept, where
    copies are repeated (batch_id, ingest_seq) rows and kept equals the clean
    row count.
    """
    observations = raw.groupBy("batch_id", "ingest_seq").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.first("video_id").alias("video_id"),
        F.first("keyword").alias("keyword"),
        F.max((~is_complete()).cast("int")).alias("_incomplete"),
        F.max((is_complete() & ~has_valid_metrics()).cast("int")).alias("_negative"),
    )
    status = (F.when(F.col("_incomplete") == 1, F.lit("incomplete"))
              .when(F.col("_negative") == 1, F.lit("negative_counter"))
              .otherwise(F.lit("valid")))
    groups = (observations.withColumn("_status", status)
              .groupBy("video_id", "keyword", "_status")
              .agg(F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_distinct")))
    valid = F.col("_status") == "valid"
    summary = groups.agg(
        F.sum("_rows").alias("rows"),
        F.sum("_distinct").alias("distinct"),
        F.sum(F.when(F.col("_status") == "incomplete", F.col("_distinct"))).alias("incomplete"),
        F.sum(F.when(F.col("_status") == "negative_counter", F.col("_distinct"))).alias("negative_counter"),
        F.sum(F.when(valid, F.col("_distinct"))).alias("valid"),
        F.count_if(valid).alias("kept"),
    )
    z = lambda c: F.coalesce(F.col(c), F.lit(0))
    rows = [
        ("rows", z("rows")),
        ("copies", z("rows") - z("distinct")),
        ("incomplete", z("incomplete")),
        ("negative_counter", z("negative_counter")),
        ("superseded", z("valid") - z("kept")),
        ("kept", z("kept")),
    ]
    return summary.select(F.inline(F.array(*[
        F.struct(F.lit(r).alias("rule"), v.cast("bigint").alias("row_count")) for r, v in rows])))


def channel_renames(clean: DataFrame) -> DataFrame:
    """Channels seen under at least two distinct titles, with their newest title."""
    titles = (clean.groupBy("channel_id", "channel_title")
              .agg(F.max(F.struct("batch_id", "ingest_seq")).alias("_last")))
    per_channel = titles.groupBy("channel_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("title_count"),
        F.max(F.struct(F.col("_last.batch_id"), F.col("_last.ingest_seq"), F.col("channel_title")))
        .alias("_latest"),
    )
    return (per_channel.where(F.col("title_count") >= 2)
            .select("channel_id", "title_count", F.col("_latest.channel_title").alias("latest_title")))


def replayed_batches(raw: DataFrame) -> DataFrame:
    """Batches whose row count exceeds their distinct ingest_seq count."""
    per_seq = raw.groupBy("batch_id", "ingest_seq").agg(F.count(F.lit(1)).alias("_n"))
    per_batch = per_seq.groupBy("batch_id").agg(
        F.sum("_n").cast("bigint").alias("row_count"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
    )
    return per_batch.where(F.col("row_count") > F.col("distinct_rows"))


def _table_drift(name: str, current: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """One table's row counts and multiset differences, from one aggregation over both versions."""
    both = current.withColumn("_old", F.lit(True)).unionByName(rebuilt.withColumn("_old", F.lit(False)))
    per_row = both.groupBy(*current.columns).agg(F.count_if("_old").alias("_was"), F.count_if(~F.col("_old")).alias("_is"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    return per_row.agg(
        total("_was").alias("current_rows"), total("_is").alias("rebuilt_rows"),
        total(F.greatest(F.col("_was") - F.col("_is"), F.lit(0))).alias("only_current"),
        total(F.greatest(F.col("_is") - F.col("_was"), F.lit(0))).alias("only_rebuilt"),
    ).select(F.lit(name).alias("table_name"), "*")


def warehouse_drift(current: dict[str, DataFrame], rebuilt: dict[str, DataFrame]) -> DataFrame:
    """Per star table: row counts of the current and the rebuilt table, and the rows
    only in one of them (multiset differences, nulls compare equal).

    Shows what the next reload will change.
    """
    return reduce(DataFrame.unionByName, [_table_drift(name, current[name], rebuilt[name].select(*current[name].columns))
                                          for name in current])


def keyword_channel_concentration(clean: DataFrame) -> DataFrame:
    """Per non-null keyword: its videos, the channel with most of them (ties by
    channel id) and that channel's share.  A share near 1 means one channel
    dominates the keyword's results.

    Totals come from a partial aggregation and the top channel from a limited
    window, so neither keeps all of a keyword's channels in one task.
    """
    per_channel = (clean.where(F.col("keyword").isNotNull())
                   .groupBy("keyword", "channel_id").agg(F.count(F.lit(1)).alias("_n")))
    totals = per_channel.groupBy("keyword").agg(F.sum("_n").cast("bigint").alias("videos"))
    first = Window.partitionBy("keyword").orderBy(F.desc("_n"), F.asc("channel_id"))
    top = (per_channel.withColumn("_rank", F.row_number().over(first)).where(F.col("_rank") == 1)
           .select("keyword", F.col("channel_id").alias("top_channel_id"),
                   F.col("_n").cast("bigint").alias("top_channel_videos")))
    return (totals.join(top, "keyword")
            .select("keyword", "videos", "top_channel_id", "top_channel_videos",
                    (F.col("top_channel_videos") / F.col("videos")).alias("top_share")))
