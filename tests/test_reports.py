"""The combined reports carry every section; the dashboard checks its columns first."""

from __future__ import annotations

import os

import pytest

from tests.conftest import data_root
from visitflow.operators import metrics
from visitflow.plans import dashboard


def test_dashboard_report_tables(spark):
    folder = os.path.join(data_root(), "sf0.001")
    tables = {r.table for r in dashboard.dashboard_report(spark, folder).select("table").distinct().collect()}
    assert tables == set(dashboard.dashboard_tables(spark, folder))
    assert len(tables) == 12


def test_dashboard_rejects_missing_columns(spark):
    df = spark.createDataFrame([("B1", 1.0)], "branch string, wait_min double")
    with pytest.raises(ValueError, match="visit_date"):
        metrics.check_columns(df)
