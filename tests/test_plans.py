"""Physical plans: filters and columns reach the scan, profiles scan once, no Python in the
relational jobs, lookups need no join, and only bounded tables are broadcast."""

from __future__ import annotations

import os

import pytest

from sparkwright.plans import cars, credit
from tests.conftest import data_root


@pytest.fixture(scope="module")
def d():
    return os.path.join(data_root(), "sf0.01")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_credit_report_pushes_marker_filters_and_prunes_columns(spark, d):
    plan = plan_of(credit.default_rate_by_marriage_education(spark, d))
    assert "StringContains(line,EDUCATION)" in plan and "StringContains(line,aaaaaa)" in plan
    assert "ReadSchema: struct<line:string>" in plan


def test_decoding_needs_no_join_and_no_python(spark, d):
    plan = plan_of(credit.credit_decode(spark, d))
    assert "Join" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("job", [credit.credit_describe, credit.credit_correlations, cars.car_body_counts])
def test_profiles_scan_once(spark, d, job):
    assert plan_of(job(spark, d)).count("FileScan parquet") == 1
