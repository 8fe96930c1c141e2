"""The run report of a request: a configured region is answered from its own newest run."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from fuelspark.functions.naming import region_slug
from fuelspark.plans import jobs


def test_configured_regions_use_their_own_newest_run(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    report = jobs.request_run_report(spark, tables).cache()
    runs = jobs.capture_observations(spark, tables).cache()
    newest = runs.groupBy("region_slug").agg(
        F.max(F.struct("snapshot_date", "snapshot_time")).alias("n")).collect()
    newest = {r.region_slug: tuple(r.n) for r in newest}
    names = report.withColumn("slug", region_slug(F.col("request_region"))) \
        .where(~F.col("request_region").startswith("Custom_Radius_"))
    seen = names.select("slug", "snapshot_date", "snapshot_time").distinct().collect()
    assert seen and all(newest[r.slug] == (r.snapshot_date, r.snapshot_time) for r in seen)
    counts = report.groupBy("request_id").agg(F.count("*").alias("n"), F.max("rank").alias("last"))
    assert counts.where("n <> last").isEmpty()
