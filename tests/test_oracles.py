"""Every report with a SQL statement of its result matches DuckDB on real and odd data.

The ``odd`` folder holds nulls, repeated rows and repeated keys, which is
where join multiplicities, null handling and tie-breaks show.
"""

from __future__ import annotations

import importlib
import os

import pytest

from tests.conftest import assert_same_rows, duck_rows, spark_rows

JOB_MODULES = ["families", "delays", "fleet", "traffic", "quality", "feed", "streaming", "network", "learning", "warehouse", "schedules"]


def _cases():
    for mod_name in JOB_MODULES:
        mod = importlib.import_module(f"flightdeck.jobs.{mod_name}")
        for attr in dir(mod):
            name = attr[: -len("_SQL")].lower()
            job = getattr(mod, name, None)
            if attr.endswith("_SQL") and job is not None and job.__module__ == mod.__name__:
                yield pytest.param(job, getattr(mod, attr), id=name)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", list(_cases()))
def test_matches_sql(spark, data_root, folder, job, sql):
    tables_dir = os.path.join(data_root, folder)
    actual = spark_rows(job(spark, tables_dir))
    expected = duck_rows(tables_dir, sql)
    assert_same_rows(actual, expected)
