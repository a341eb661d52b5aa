"""The command line runs a job and a persistent refresh."""

from __future__ import annotations

import os
import tempfile

from vidmart.__main__ import main
from vidmart.plans.warehouse import read_mart
from tests.conftest import data_dir


def test_cli_runs_a_job(spark, capsys):
    assert main(["dim_keyword", os.path.join(data_dir(), "sf0.001"), "--show", "3"]) == 0
    assert "keyword_name" in capsys.readouterr().out


def test_cli_refresh_twice_keeps_marts(spark, capsys):
    root = os.path.join(tempfile.mkdtemp(prefix="cli-"), "prod")
    landed = os.path.join(data_dir(), "sf0.001")
    assert main(["refresh", landed, "--root", root]) == 0
    first = sorted(tuple(r) for r in read_mart(spark, f"{root}/marts", "video_count_by_day").collect())
    assert main(["refresh", landed, "--root", root]) == 0
    again = sorted(tuple(r) for r in read_mart(spark, f"{root}/marts", "video_count_by_day").collect())
    assert first == again and first
    assert "total_engagement" in capsys.readouterr().out
