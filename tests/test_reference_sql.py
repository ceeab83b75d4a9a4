"""Every job with reference SQL returns the same rows as that SQL run in DuckDB."""

from __future__ import annotations

import importlib
import os

import pytest

from farebox.plans.reference_sql import reference_sql
from tests.compare import duck, duck_rows, same_values, spark_rows
from tests.conftest import data_root

PLAN_MODULES = ["curate", "analyse", "maps", "model", "store", "live", "driving", "demand", "alerts", "routes", "like_trips", "planning"]
STAGED = {"resume_curate_after_stop", "incremental_ingest_months"}


def job(name: str):
    for mod in PLAN_MODULES:
        m = importlib.import_module(f"farebox.plans.{mod}")
        if hasattr(m, name):
            return getattr(m, name)
    raise LookupError(name)


CASES = sorted(n for n in reference_sql() if n not in STAGED)


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, folder, name):
    data_dir = os.path.join(data_root(), folder)
    df = job(name)(spark, data_dir)
    cols, got = spark_rows(df)
    con = duck(data_dir)
    ref_cols, want = duck_rows(con, reference_sql()[name])
    assert cols == ref_cols
    assert len(got) == len(want)
    assert same_values(got, want), [pair for pair in zip(got, want) if pair[0] != pair[1]][:3]
