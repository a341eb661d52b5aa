"""Runnable jobs: each takes a SparkSession and the folder holding the landed
tables (``<folder>/<table>.parquet``) and returns a DataFrame.

Jobs that write tables (stage, raw, clean, warehouse, marts, quarantine,
checkpoints, JDBC) do so in a fresh folder under the cluster's shared
checkpoint folder (see ``vidmart.session``) and return what they wrote, read
back.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidmart import schemas
from vidmart.functions.text import normalize_text
from vidmart.functions.times import format_utc
from vidmart.operators import clean as clean_ops
from vidmart.operators import ingest, keywords, marts, quality, star
from vidmart.operators import growth, history, overlap
from vidmart.operators.reach import approx_keyword_reach as _approx_keyword_reach
from vidmart.plans import fetch as fetch_plan
from vidmart.plans import refresh as refresh_plan
from vidmart.plans import repair as repair_plan
from vidmart.plans import replay as replay_plan
from vidmart.plans import star_database as database_plan
from vidmart.plans import star_sync as sync_plan
from vidmart.plans import warehouse as warehouse_plan
from vidmart.plans.landed import Landed
from vidmart.session import run_folder, use_utc
from vidmart.sources import catalog, jdbc, lake, stage
from vidmart.sources.landed import landed_table
from vidmart.streaming import clean_stream, drain

# The fixed "now" of the watermark report: the end of the landed history.
WATERMARK_NOW = dt.datetime(2025, 6, 1, 0, 0, 0)
WATERMARK_LOOKBACK_DAYS = 7


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    use_utc(spark)
    return landed_table(spark, folder, name)


def _raw(spark, folder):
    return _table(spark, folder, "video_observations")


def _clean(spark, folder):
    return clean_ops.clean_videos(_raw(spark, folder))


def _warehouse(spark, folder) -> dict[str, DataFrame]:
    return {
        "dim_channel": _table(spark, folder, "wh_channels"),
        "dim_keyword": _table(spark, folder, "wh_keywords"),
        "fact_video": _table(spark, folder, "wh_videos"),
        "bridge_video_keyword": _table(spark, folder, "wh_video_keywords"),
    }


def _landed(spark, folder) -> Landed:
    use_utc(spark)
    return Landed.read(spark, folder)


def _distinct_observations(raw: DataFrame) -> DataFrame:
    """Raw rows with exact copies removed (copies share batch_id and ingest_seq)."""
    return raw.dropDuplicates(["batch_id", "ingest_seq"])


# Cleaning.

def clean_videos(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the raw observations and publish the clean table (partitioned by day)."""
    out = run_folder(spark, "clean")
    lake.clean_write(_clean(spark, folder), f"{out}/clean_videos", replace_days_only=True)
    return lake.read_clean(spark, f"{out}/clean_videos")


def drop_incomplete(spark, folder):
    """Raw observations whose required text and time fields are all present (identity columns)."""
    return clean_ops.drop_incomplete(_raw(spark, folder)).select("batch_id", "ingest_seq", "video_id", "keyword")


def valid_metrics(spark, folder):
    """Raw observations whose counters are each null or non-negative."""
    return clean_ops.valid_metrics(_raw(spark, folder)).select("batch_id", "ingest_seq", *schemas.COUNTERS)


def _normalized(spark, folder, keep_whitespace):
    rows = _raw(spark, folder).select(
        "batch_id", "ingest_seq",
        normalize_text("title", keep_whitespace).alias("title_norm"),
        normalize_text("description", keep_whitespace).alias("description_norm"))
    return rows.dropDuplicates(["batch_id", "ingest_seq"])


def normalize_text_compact(spark, folder):
    """Titles and descriptions normalised without white space."""
    return _normalized(spark, folder, False)


def normalize_text_spaced(spark, folder):
    """Titles and descriptions normalised keeping word breaks."""
    return _normalized(spark, folder, True)


def refresh_clean_days(spark, folder):
    """Drain the stage, then merge what it loaded into the clean table, replacing only the days it touches."""
    use_utc(spark)
    out = run_folder(spark, "clean-days")
    lake.clean_write(clean_ops.clean_videos(_raw(spark, folder)), f"{out}/clean", replace_days_only=False)
    stage_path = f"{folder.rstrip('/')}/stage_lines.parquet"
    drain.drain_stage(spark, drain.stage_line_stream(spark, stage_path), f"{out}/drained", f"{out}/quarantine",
                      f"{out}/checkpoints/drain")
    return refresh_plan.refresh_clean_days(spark, f"{out}/clean", lake.read_raw(spark, f"{out}/drained"))


def stream_clean(spark, folder):
    """Maintain clean from raw read as a stream; returns the clean table."""
    use_utc(spark)
    out = run_folder(spark, "stream-clean")
    raw_path = f"{folder.rstrip('/')}/video_observations.parquet"
    clean_stream.stream_clean(spark, clean_stream.raw_stream(spark, raw_path), f"{out}/clean",
                              f"{out}/checkpoints/clean")
    return lake.read_clean(spark, f"{out}/clean")


# Star schema.

def dim_channel(spark, folder):
    """Channel dimension over the cleaned raw table: the newest name per channel."""
    return star.dim_channel(_clean(spark, folder))


def dim_keyword(spark, folder):
    """Keyword dimension over the cleaned raw table: every distinct non-null keyword."""
    return star.dim_keyword(_clean(spark, folder))


def fact_video(spark, folder):
    """Video fact over the cleaned raw table: one row per video from its latest observation."""
    return star.fact_video(_clean(spark, folder))


def bridge_video_keyword(spark, folder):
    """Video-keyword pairs of the cleaned raw table."""
    return star.bridge_video_keyword(_clean(spark, folder))


def channel_renames(spark, folder):
    """Channels seen under two or more titles in the cleaned raw table, with the newest title."""
    return quality.channel_renames(_clean(spark, folder))


def keyword_channel_concentration(spark, folder):
    """Per keyword of the cleaned raw table, the share of its videos from its largest channel."""
    return quality.keyword_channel_concentration(_clean(spark, folder))


def raw_quality_report(spark, folder):
    """Accounting of every raw row: copies, incomplete, negative, superseded and kept."""
    return quality.raw_quality_report(_raw(spark, folder))


def replayed_batches(spark, folder):
    """Batches appended to raw more than once."""
    return quality.replayed_batches(_raw(spark, folder))


def approx_keyword_reach(spark, folder):
    """Estimated distinct videos per keyword over the whole raw history (HLL sketches)."""
    return _approx_keyword_reach(_raw(spark, folder))


def dedup_batch(spark, folder):
    """Per batch, the last observation of each video and keyword (null and '' merged)."""
    return ingest.dedup_batch(_raw(spark, folder)).select("batch_id", "ingest_seq", "video_id", "keyword")


def top_per_keyword(spark, folder):
    """The 100 most viewed results per batch and keyword."""
    return ingest.top_per_keyword(_raw(spark, folder), "views", 100)


def high_watermark(spark, folder):
    """The next fetch cursor: latest publication time in raw, else a lookback from the end of history."""
    return ingest.high_watermark(_raw(spark, folder), WATERMARK_NOW, WATERMARK_LOOKBACK_DAYS)


# Keywords.

def feed_keywords(spark, folder):
    """Kept item titles of every landed trend feed, in document order."""
    return keywords.feed_keywords(_table(spark, folder, "trend_feeds"))


def manual_keywords(spark, folder):
    """Each region's fallback keyword list, split, stripped and deduplicated in order."""
    return keywords.manual_keywords(_table(spark, folder, "keyword_settings"))


def resolve_keywords(spark, folder):
    """Each run's ordered search keywords (feed when usable, else the manual list)."""
    landed = _landed(spark, folder)
    return keywords.resolve_keywords(landed.runs, landed.feeds, landed.settings)


# Search and statistics.

def capped_search_pages(spark, folder):
    """The search pages each run would really have fetched."""
    landed = _landed(spark, folder)
    return ingest.capped_search_pages(landed.search_pages, landed.runs)


def search_items(spark, folder):
    """Every item of every landed search page, fields as delivered."""
    return ingest.search_items(_table(spark, folder, "search_pages"))


def _records(landed: Landed) -> DataFrame:
    return ingest.video_records(landed.search_pages, landed.runs, strict=False)


def video_records(spark, folder):
    """Items of fetched pages as observation records (lenient time parsing)."""
    return _records(_landed(spark, folder))


def video_statistics(spark, folder):
    """Counters per run, keyword and video from the landed statistics responses."""
    return ingest.video_statistics(_table(spark, folder, "stat_responses"))


def attach_statistics(spark, folder):
    """Each fetched record with its run and keyword's counters."""
    landed = _landed(spark, folder)
    return ingest.attach_statistics(_records(landed), ingest.video_statistics(landed.stat_responses))


def keyword_fanout(spark, folder):
    """Fetched records of each run's resolved keywords, with the keyword's rank."""
    landed = _landed(spark, folder)
    resolved = keywords.resolve_keywords(landed.runs, landed.feeds, landed.settings)
    return ingest.keyword_fanout(_records(landed), resolved)


def run_cursors(spark, folder):
    """Each run's publication-time cursor from the raw rows of earlier runs."""
    return ingest.run_cursors(_table(spark, folder, "fetch_runs"), _raw(spark, folder))


def format_cursor(spark, folder):
    """Each run's cursor as search-service text (Z) and stage text (+00:00)."""
    cursors = run_cursors(spark, folder)
    return cursors.select("batch_id", format_utc("cursor", zulu=True).alias("zulu_text"),
                          format_utc("cursor", zulu=False).alias("stage_text"))


def late_search_items(spark, folder):
    """Fetched records older than their run's cursor (late data)."""
    landed = _landed(spark, folder)
    cursors = ingest.run_cursors(landed.runs, _raw(spark, folder))
    return ingest.late_search_items(_records(landed), cursors)


def late_share_by_keyword(spark, folder):
    """Per search keyword, the share of fetched results older than their run's cursor."""
    landed = _landed(spark, folder)
    cursors = ingest.run_cursors(landed.runs, _raw(spark, folder))
    return ingest.late_share_by_keyword(_records(landed), cursors)


def fetch_batch(spark, folder):
    """Build and stage the batch of every landed run; returns the staged rows."""
    out = run_folder(spark, "fetch")
    batches = lake.batch_maxima(_raw(spark, folder))
    return fetch_plan.fetch_batch(spark, _landed(spark, folder), batches, f"{out}/stage")


def replay_landed_runs(spark, folder):
    """Replay every landed run in time order onto raw plus the drained stage."""
    out = run_folder(spark, "replay")
    raw_dir = f"{out}/raw"
    lake.raw_append(_raw(spark, folder), raw_dir)
    lake.raw_append(stage.loadable_stage_rows(_table(spark, folder, "stage_lines")), raw_dir)
    return replay_plan.replay_landed_runs(spark, _landed(spark, folder), raw_dir, f"{out}/stage")


# History.

def channel_name_history(spark, folder):
    """Every name a channel has carried, with the time it was valid."""
    return history.channel_name_history(_raw(spark, folder), _table(spark, folder, "fetch_runs"))


def channel_view_growth(spark, folder):
    """Views gained per channel and run since its videos were last observed."""
    return growth.channel_view_growth(_raw(spark, folder))


def top_channels_history(spark, folder):
    """Write the top channels of every day of the run history as a table and read it back."""
    out = f"{run_folder(spark, 'history')}/top_channels_history"
    days = history.top_channels_history(_raw(spark, folder), _table(spark, folder, "fetch_runs"))
    schema = days.schema
    lake.write_table(days, out)
    return spark.read.schema(schema).parquet(out)


def keyword_redundancy(spark, folder):
    """Per keyword, the videos only it finds and the keyword that overlaps it most."""
    return overlap.keyword_redundancy(star.bridge_video_keyword(_clean(spark, folder)))


# Stage.

def stage_roundtrip(spark, folder):
    """Write every batch of observations to the stage and read it back."""
    out = run_folder(spark, "stage")
    rows = _distinct_observations(_raw(spark, folder)).select(*schemas.STAGE_COLUMNS)
    stage.stage_write(rows, f"{out}/stage")
    return stage.stage_read(spark, f"{out}/stage")


def stage_line_errors(spark, folder):
    """Landed stage lines that cannot become raw rows, with the reason."""
    return stage.stage_line_errors(_table(spark, folder, "stage_lines"))


def stage_backlog(spark, folder):
    """Per staged batch, how many lines are pending, already in raw, or unloadable."""
    return stage.stage_backlog(_table(spark, folder, "stage_lines"), _raw(spark, folder))


def _drain(spark, folder, strict):
    use_utc(spark)
    out = run_folder(spark, "drain")
    raw_dir = f"{out}/raw"
    stage_path = f"{folder.rstrip('/')}/stage_lines.parquet"
    try:
        drain.drain_stage(spark, drain.stage_line_stream(spark, stage_path), raw_dir,
                          f"{out}/quarantine", f"{out}/checkpoints/drain", strict=strict)
    except drain.StageValidationError:
        if not strict:
            raise
    return lake.read_raw(spark, raw_dir).select(*schemas.APPENDED_COLUMNS)


def drain_stage(spark, folder):
    """Drain the landed stage lines into a raw table, quarantining bad lines."""
    return _drain(spark, folder, strict=False)


def drain_stage_strict(spark, folder):
    """Strict drain: any unloadable line appends nothing (the result is then empty)."""
    return _drain(spark, folder, strict=True)


# Warehouse.

def key_violations(spark, folder):
    """Duplicate keys and required-column nulls of the landed warehouse tables."""
    return quality.key_violations(_warehouse(spark, folder))


def foreign_key_violations(spark, folder):
    """Orphan references of the landed warehouse tables."""
    return quality.foreign_key_violations(_warehouse(spark, folder))


def warehouse_drift(spark, folder):
    """What a reload from raw would change in the landed warehouse, per table."""
    return quality.warehouse_drift(_warehouse(spark, folder), star.build_star(_clean(spark, folder)))


def reload_warehouse(spark, folder):
    """Rebuild the star from clean, validate it and replace the warehouse tables."""
    out = run_folder(spark, "reload")
    lake.clean_write(_clean(spark, folder), f"{out}/clean", replace_days_only=False)
    return warehouse_plan.reload_warehouse(spark, lake.read_clean(spark, f"{out}/clean"), f"{out}/warehouse")


def build_marts(spark, folder):
    """Publish staging views and rebuild the four marts from the warehouse tables."""
    out = run_folder(spark, "marts")
    paths = warehouse_plan.publish_marts(spark, _warehouse(spark, folder), f"{out}/marts")
    counts = [warehouse_plan.read_mart(spark, f"{out}/marts", name)
              .agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("mart"), F.lit(path).alias("path"), "row_count")
              for name, path in paths.items()]
    result = counts[0]
    for part in counts[1:]:
        result = result.unionByName(part)
    return result


def refresh_analytics(spark, folder):
    """A full refresh over the landed tables; returns the channel engagement mart."""
    out = run_folder(spark, "refresh")
    layout = refresh_plan.RefreshLayout(out)
    lake.raw_append(_raw(spark, folder), layout.raw)
    return refresh_plan.refresh_analytics(spark, _landed(spark, folder),
                                          f"{folder.rstrip('/')}/stage_lines.parquet", layout)


def scheduled_refresh(spark, folder):
    """The refresh as five separate tasks that share only the store; returns its tables' row counts."""
    layout = refresh_plan.RefreshLayout(run_folder(spark, "scheduled"))
    landed = _landed(spark, folder)
    refresh_plan.seed_raw(spark, folder, layout)
    refresh_plan.fetch_task(spark, landed, layout)
    refresh_plan.load_task(spark, f"{folder.rstrip('/')}/stage_lines.parquet", layout)
    refresh_plan.clean_task(spark, layout)
    refresh_plan.warehouse_task(spark, layout)
    refresh_plan.marts_task(spark, layout)
    return refresh_plan.table_sizes(spark, layout)


def repair_raw(spark, folder):
    """Remove the copies that replayed batches left in the raw table, rewriting only their days."""
    raw_dir = f"{run_folder(spark, 'repair')}/raw"
    lake.raw_append(_raw(spark, folder), raw_dir)
    repair_plan.repair_raw(spark, raw_dir)
    return lake.read_raw(spark, raw_dir).select("batch_id", "ingest_seq", *[
        c for c in schemas.RAW_COLUMNS if c not in ("batch_id", "ingest_seq")])


def _database() -> tuple[str, dict[str, str]]:
    """A fresh in-memory database that only this process sees."""
    return (f"jdbc:derby:memory:vidmart_{uuid.uuid4().hex[:12]};create=true",
            {"driver": "org.apache.derby.jdbc.EmbeddedDriver"})


def export_star_jdbc(spark, folder):
    """Append the rebuilt fact table to an in-process database table and read it back."""
    url, props = _database()
    jdbc.jdbc_sink(star.fact_video(_clean(spark, folder)), url, "FACT_VIDEO", props)
    return jdbc.jdbc_table(spark, url, "FACT_VIDEO", props, split_on="publish_date").select(
        F.col("video_id"), F.col("channel_id"), F.col("publish_date").cast("date"),
        *[F.col(c).cast("bigint") for c in schemas.COUNTERS])


def reload_star_database(spark, folder):
    """Replace all four star tables in an in-process database and read them back."""
    url, props = _database()
    database_plan.reload_star_database(spark, star.build_star(_clean(spark, folder)), url, props)
    return database_plan.read_star_database(spark, url, props)


def sync_star_database(spark, folder):
    """Bring star tables with declared keys, in an in-process database, up to date after a drain; returns the changed rows."""
    url, props = _database()
    raw = _raw(spark, folder)
    sync_plan.declare_star_tables(spark, url, props, blank_padded=True)
    for name, table in database_plan.in_load_order(star.build_star(clean_ops.clean_videos(raw))):
        jdbc.jdbc_sink(table, url, name, props)
    drained = stage.loadable_stage_rows(_table(spark, folder, "stage_lines"))
    new = clean_ops.clean_videos(raw.unionByName(drained))
    return sync_plan.sync_star_database(spark, star.build_star(new), url, props)


def ensure_tables(spark, folder):
    """Declare lake, warehouse and mart tables (if missing) and the landed tables;
    returns every declared table with its row count."""
    use_utc(spark)
    out = run_folder(spark, "catalog")
    declared = catalog.ensure_tables(spark, out) + catalog.register_landed(spark, folder, out)
    counts = [spark.table(f"`{ns}`.`{name}`").agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(ns).alias("namespace"), F.lit(name).alias("table_name"),
                      F.lit(location).alias("location"), "row_count")
              for ns, name, location in declared]
    result = counts[0]
    for part in counts[1:]:
        result = result.unionByName(part)
    return result


# Marts over the warehouse tables.

def stg_fact_video(spark, folder):
    """The landed fact table with null counters read as zero."""
    return marts.stg_fact_video(_table(spark, folder, "wh_videos"))


def videos_with_channel(spark, folder):
    """Every landed fact row with its channel name, unknown channels kept."""
    wh = _warehouse(spark, folder)
    return marts.videos_with_channel(wh["fact_video"], wh["dim_channel"])


def channel_videos(spark, folder):
    """Landed fact rows paired with their channel rows, unknown channels dropped."""
    wh = _warehouse(spark, folder)
    return marts.channel_videos(wh["fact_video"], wh["dim_channel"])


def keyword_videos(spark, folder):
    """Landed bridge rows paired with their video's counters."""
    wh = _warehouse(spark, folder)
    return marts.keyword_videos(wh["bridge_video_keyword"], wh["fact_video"])


def channel_engagement(spark, folder):
    """Engagement totals and video counts per channel of the landed warehouse."""
    wh = _warehouse(spark, folder)
    return marts.channel_engagement(wh["fact_video"], wh["dim_channel"])


def channel_activity_by_day(spark, folder):
    """Fact rows and views per channel and publication day of the landed warehouse."""
    return marts.channel_activity_by_day(_table(spark, folder, "wh_videos"))


def keyword_totals(spark, folder):
    """Distinct videos and counter sums per keyword of the landed warehouse."""
    wh = _warehouse(spark, folder)
    return marts.keyword_totals(wh["bridge_video_keyword"], wh["fact_video"])


def _published_mart(spark, folder, name: str, order) -> DataFrame:
    """Rebuild one mart from the warehouse tables, overwrite ``marts.<name>`` and read it back."""
    out = run_folder(spark, "mart")
    mart = marts.build_marts(_warehouse(spark, folder))[name]
    warehouse_plan.publish_mart(spark, mart, f"{out}/marts", name)
    return spark.table(f"marts.{name}").orderBy(*order)


def top_videos_by_views(spark, folder):
    """Publish the top-videos mart from the landed warehouse and read it back in order."""
    return _published_mart(spark, folder, "top_videos_by_views", [
        F.desc("views"), F.asc("video_id"), F.asc_nulls_first("channel_name"), F.asc_nulls_first("publish_date")])


def top_channels_by_engagement(spark, folder):
    """Publish the top-channels mart from the landed warehouse and read it back in order."""
    return _published_mart(spark, folder, "top_channels_by_engagement", [
        F.desc("total_engagement"), F.asc("channel_id"), F.asc_nulls_first("channel_name")])


def top_keywords_by_total_views(spark, folder):
    """Publish the top-keywords mart from the landed warehouse and read it back in order."""
    return _published_mart(spark, folder, "top_keywords_by_total_views", [
        F.desc("total_views"), F.asc_nulls_first("keyword_name")])


def video_count_by_day(spark, folder):
    """Publish the videos-per-day mart from the landed warehouse and read it back in order."""
    return _published_mart(spark, folder, "video_count_by_day", [F.asc_nulls_first("publish_date")])


def video_view_growth(spark, folder):
    """Views gained by each video since the previous run that observed it."""
    return growth.video_view_growth(_raw(spark, folder))


def top_channels_from_raw(spark, folder):
    """Top channels by engagement straight from the raw observations (no writes):
    clean, star, then the engagement mart over the staged fact."""
    clean = _clean(spark, folder)
    return marts.top_channels_by_engagement(star.fact_video(clean), star.dim_channel(clean))
