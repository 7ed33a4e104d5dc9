"""Every job with reference SQL returns exactly what that SQL states."""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same
from tripline.plans import jobs
from tripline.plans.sql import available, reference_sql

ORDERED = {"hourly_profile", "monthly_trend", "unreliable_routes"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", available())
def test_matches_reference_sql(spark, data_dir, name, folder):
    d = os.path.join(data_dir, folder)
    df = getattr(jobs, name)(spark, d)
    assert_same(df, d, reference_sql(name), ordered=name in ORDERED)
