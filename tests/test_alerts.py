"""Alerts are appended once, however often the job runs."""

import os

from pricetide.plans import dashboard


def test_alerts_are_sent_once(spark, tables_dir, scratch_dir):
    first = dashboard.price_alerts_job(spark, tables_dir, scratch_dir)["alerts"]
    assert first == dashboard.price_alerts(spark, tables_dir).count() > 0
    assert dashboard.price_alerts_job(spark, tables_dir, scratch_dir)["alerts"] == 0
    assert spark.read.parquet(os.path.join(scratch_dir, "price_alert")).count() == first
