"""Each query with a SQL statement of its result matches DuckDB over the same tables."""

from __future__ import annotations

import pytest

from vidmart import jobs
from vidmart.statements import statement, statement_names
from tests.compare import assert_same

# Queries whose result order is part of their definition.
ORDERED = {"top_videos_by_views", "top_channels_by_engagement", "top_keywords_by_total_views",
           "video_count_by_day", "top_channels_from_raw"}
JOB_NAMES = {"normalize_text": "normalize_text_compact"}


@pytest.mark.parametrize("name", statement_names())
def test_query_matches_statement(spark, sf001, name):
    job = getattr(jobs, JOB_NAMES.get(name, name))
    assert_same(job(spark, sf001), sf001, statement(name), ordered=name in ORDERED)


@pytest.mark.parametrize("name", statement_names())
def test_query_matches_statement_on_odd_rows(spark, odd, name):
    job = getattr(jobs, JOB_NAMES.get(name, name))
    assert_same(job(spark, odd), odd, statement(name), ordered=name in ORDERED)
