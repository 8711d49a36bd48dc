"""Jobs that must account for every row: uploads, exported records, monthly changes and alerts."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from cargolens.plans import dashboard


def test_breaches_are_written_to_the_alerts_table(spark, sf_small, tmp_path):
    found = dashboard.sla_breaches(spark, sf_small, 0.5, str(tmp_path / "alerts"))
    assert 0 < found.count() == spark.read.parquet(str(tmp_path / "alerts")).where("delay_rate >= 0.5").count()
