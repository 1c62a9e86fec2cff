"""Every job with a reference SQL statement returns exactly what DuckDB computes from it.

Each ``<job>_sql`` module beside a job module states the result of the job of the same
name; here both run over the same raw tables, at scale 0.01 and on the small table copy
with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import importlib
import os
import re

import pytest

from tests.conftest import assert_same_rows, data_root, duck

MODULES = [
    "sparkwright.plans.credit", "sparkwright.plans.bank", "sparkwright.plans.sms", "sparkwright.plans.cars",
    "sparkwright.plans.mpg", "sparkwright.plans.flowers", "sparkwright.plans.staff",
    "sparkwright.plans.reserves", "sparkwright.plans.nightly", "sparkwright.plans.ratings", "sparkwright.plans.feed", "sparkwright.streaming.feed",
]


def _cases():
    for mod in MODULES:
        sql_mod = importlib.import_module(mod + "_sql")
        for const in sorted(dir(sql_mod)):
            if const.endswith("_SQL") and not const.startswith("_"):
                yield mod, const[:-4].lower(), getattr(sql_mod, const)


CASES = list(_cases())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,job,sql", CASES, ids=[c[1] for c in CASES])
def test_job_matches_reference_sql(spark, folder, module, job, sql):
    data_dir = os.path.join(data_root(), folder)
    fn = getattr(importlib.import_module(module), job)
    ordered = re.search(r"ORDER BY[^()]*$", sql.strip()) is not None
    assert_same_rows(fn(spark, data_dir), duck(data_dir), sql, ordered=ordered)
