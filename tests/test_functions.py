"""Column expressions on edge inputs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from vidmart.functions import format_utc, normalize_text, parse_utc, publish_date, safe_int, strip_unicode


def _one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"c {dtype}")
    return [r[0] for r in df.select(expr(F.col("c"))).collect()]


def test_normalize_default_deletes_white_space(spark):
    got = _one_col(spark, ["Hello, World 2!", "a\\b c", "Café Noir", None, "  Ünï\tcode 😀 X "], normalize_text)
    assert got == ["helloworld2", "a\\bc", "cafnoir", None, "ncodex"]


def test_normalize_spaced_keeps_word_breaks(spark):
    got = _one_col(spark, ["Hello, World 2!", "a\\b c", " x\ty\n ", " a b"],
                   lambda c: normalize_text(c, keep_whitespace=True))
    assert got == ["hello world 2", "ab c", "x\ty\n", "a b"]


def test_normalize_is_idempotent(spark):
    once = _one_col(spark, ["Hello, World 2!", "A\\B  c!", "ÅÄÖ 12"], normalize_text)
    assert _one_col(spark, once, normalize_text) == once


def test_safe_int(spark):
    values = [" 12 ", "+7", "-3", "3000000000", "1.5", "1e3", "", "abc", None, "１２",
              "99999999999999999999", "\t5", "n/a"]
    assert _one_col(spark, values, safe_int) == [12, 7, -3, 3000000000] + [None] * 9


def test_parse_utc_converts_offsets(spark):
    got = _one_col(spark, ["2024-01-01T23:30:00-05:00", "2025-05-13T11:41:35.316Z", "2025-05-13T11:41:35Z",
                           "not reported", "", None, "2025-05-13"], parse_utc)
    assert got == [dt.datetime(2024, 1, 2, 4, 30), dt.datetime(2025, 5, 13, 11, 41, 35, 316000),
                   dt.datetime(2025, 5, 13, 11, 41, 35), None, None, None, None]
    day = _one_col(spark, ["2024-01-01T23:30:00-05:00"], lambda c: publish_date(parse_utc(c)))
    assert day == [dt.date(2024, 1, 2)]


def test_format_utc(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 1, 2, 3, 4, 5),), (dt.datetime(2025, 1, 2, 3, 4, 5, 120),)],
                               "t timestamp")
    got = [tuple(r) for r in df.select(format_utc("t", zulu=True), format_utc("t")).collect()]
    assert got == [("2025-01-02T03:04:05Z", "2025-01-02T03:04:05+00:00"),
                   ("2025-01-02T03:04:05.000120Z", "2025-01-02T03:04:05.000120+00:00")]


def test_strip_unicode(spark):
    got = _one_col(spark, ["  a b ", "　x ", "\n\ty\r", "", None], strip_unicode)
    assert got == ["a b", "x", "y", "", None]
