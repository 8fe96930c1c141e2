"""Plans that must hold when the tables grow: no step repeated, no whole split sorted."""

from __future__ import annotations

import os

from fuelspark.llm.simhash import near_duplicates
from fuelspark.operators import history
from fuelspark.operators.extract import PAGES_PER_TASK, card_extract
from fuelspark.operators.history import archived_files, history_import
from fuelspark.operators.reports import city_report
from fuelspark.plans import jobs
from fuelspark.plans.capture import capture_plan_from
from fuelspark.sources.sinks import as_stored, read_history, write_snapshots
from fuelspark.sources.tables import Tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cards_are_cleaned_and_deduplicated_once(spark, data_dir):
    plan = capture_plan_from(Tables(spark, os.path.join(data_dir, "sf0.001")))
    for rows in (plan.fields, plan.deduped):
        text = _plan(rows)
        assert "regexp" not in text.lower() and "Exchange" not in text


def test_archive_is_dealt_out_before_it_is_sorted(spark, data_dir):
    rows, _ = history_import(Tables(spark, os.path.join(data_dir, "sf0.001")).price_history)
    below = _plan(rows).split("Exchange", 1)[1]
    assert "Sort" not in below


def test_archived_files_are_read_by_name(spark):
    names = ["gas_A_b_2025-01-02_03-04.csv", "gas_A_b_2025-01-02_03-04.csv", "gas_A_2025-01-02_03-05.csv\n", "x.csv"]
    found = archived_files(spark.createDataFrame([(n,) for n in names], "file_name string"))
    assert sorted(tuple(r)[1:] for r in found.collect()) == [
        ("A", "2025-01-02", "03-05"), ("A_b", "2025-01-02", "03-04")]


def test_near_duplicates_broadcast_no_growing_table(spark):
    docs = spark.createDataFrame([(1, "a b c d"), (2, "a b c d"), (3, "e f g")], "doc_id long, text string")
    assert "BroadcastHashJoin" not in _plan(near_duplicates(docs))


def test_a_history_write_works_its_rows_out_once(spark, scratch):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    keys = "region_slug string, snapshot_date string, snapshot_time string"
    rows = spark.createDataFrame([("A", "2025-01-02", "03-04"), ("B", "2025-01-02", "03-04")], keys)
    path = os.path.join(scratch, "history")
    write_snapshots(spark, as_stored(rows.mapInPandas(counted, keys)), path)
    assert seen.value == read_history(spark, path).count() == 2


def test_parse_tasks_follow_the_number_of_pages(spark, data_dir):
    pages = Tables(spark, os.path.join(data_dir, "sf0.001")).capture_pages
    assert card_extract(pages, expected=100 * PAGES_PER_TASK).rdd.getNumPartitions() == 100


def test_latest_view_has_no_file_per_region(spark, data_dir):
    latest = jobs.latest_refresh(spark, os.path.join(data_dir, "sf0.001"))
    assert len(latest.inputFiles()) < latest.select("region_slug").distinct().count()


def test_archive_tasks_follow_its_rows_and_reports_shuffle_once(spark, data_dir, monkeypatch):
    archive = Tables(spark, os.path.join(data_dir, "sf0.001")).price_history
    monkeypatch.setattr(history, "ROWS_PER_TASK", 50)
    report = city_report(history_import(archive)[0])
    assert _plan(report).count("Exchange") == 1
    assert report.rdd.getNumPartitions() == -(-archive.count() // 50)


def test_retained_rows_are_worked_out_once(spark, data_dir):
    plan = _plan(jobs._kept_rows(Tables(spark, os.path.join(data_dir, "sf0.001"))))
    assert sum("line_no" in line for line in plan.splitlines() if "FileScan" in line) == 1
