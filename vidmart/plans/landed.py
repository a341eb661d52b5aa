"""The landed inputs of a fetch, as one bundle of DataFrames."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from vidmart.sources.landed import landed_table


@dataclass
class Landed:
    """Landed fetch inputs: runs, feeds, settings, search pages, statistics responses."""

    runs: DataFrame
    feeds: DataFrame
    settings: DataFrame
    search_pages: DataFrame
    stat_responses: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Landed":
        return cls(
            runs=landed_table(spark, folder, "fetch_runs"),
            feeds=landed_table(spark, folder, "trend_feeds"),
            settings=landed_table(spark, folder, "keyword_settings"),
            search_pages=landed_table(spark, folder, "search_pages"),
            stat_responses=landed_table(spark, folder, "stat_responses"),
        )
