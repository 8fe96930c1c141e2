"""The region-by-brand grid of rule usage, however long either list is."""

from __future__ import annotations

import os

import pytest

from fuelspark.operators import audits
from fuelspark.plans import jobs
from fuelspark.sources.tables import Tables
from tests.compare import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rule_usage_matches_sql(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    t = Tables(spark, tables)
    result = audits.discount_rule_usage(jobs._history_rows(t), t.discount_rules)
    assert_same(result, duck(tables), audits.DISCOUNT_RULE_USAGE_SQL)


def test_rule_usage_lists_every_brand_of_a_long_list(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    rows = jobs._history_rows(t)
    rules = spark.range(2500).selectExpr(
        "int(id) priority", "concat('Invented Brand ', id) brand", "cast(0.1 as decimal(6,2)) amount")
    rows = rows.where("line_no <= 3")
    regions = rows.select("region_slug").distinct().count()
    assert audits.discount_rule_usage(rows, rules).count() == regions * 2501
