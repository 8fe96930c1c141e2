"""The capture pipeline against a row-by-row Python version of it."""

from __future__ import annotations

import os

import pytest

from fuelspark.plans import jobs
from fuelspark.schemas import OBSERVATION_COLUMNS
from tests import brute_force
from tests.compare import normalize


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_capture_observations_match_brute_force(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    result = jobs.capture_observations(spark, tables)
    assert result.columns == OBSERVATION_COLUMNS
    actual = normalize(result.collect())
    expected = normalize(brute_force.capture_observations(tables))
    assert len(actual) == len(expected)
    assert actual == expected


def test_observation_key_is_unique(spark, data_dir):
    result = jobs.capture_observations(spark, os.path.join(data_dir, "odd"))
    key = ["region_slug", "snapshot_date", "snapshot_time", "station", "address"]
    assert result.count() == result.select(*key).distinct().count()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_capture_rejects_match_brute_force(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    result = jobs.capture_rejects_by_region(spark, tables)
    assert result.columns == ["region_name", "snapshot_date", "reason", "pages", "rejected",
                              "share", "runs", "whole_runs"]
    actual = normalize(result.collect())
    expected = normalize(brute_force.capture_rejects(tables))
    assert actual == expected
