"""Nothing of the test month may reach the models before they score it."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from farebox.plans import curate, estimates, holdout, model


def test_other_trips_of_the_month_change_no_prediction(spark, sf_small):
    trips = curate.clean_trips(spark, sf_small)
    tables = curate.weather_rows(spark, sf_small), curate.holiday_calendar(spark, sf_small)
    november, odd = F.col("month") == 11, F.col("trip_time") % 2 == 1
    changed = trips.withColumns({c: F.when(november & odd, F.col(c) * 50).otherwise(F.col(c)) for c in ("trip_miles", "earnings")})
    even = lambda rows: sorted(tuple(r) for r in rows.where(~odd).select("trip_miles", "earnings", "prediction").collect())
    before, _ = holdout.score_unseen_month(trips, *tables)
    after, _ = holdout.score_unseen_month(changed, *tables)
    for name in ("linear", "lasso"):
        assert np.allclose(even(before[name]), even(after[name]), rtol=1e-9)


def test_errors_cover_the_whole_month(spark, sf_small):
    got = {(r["model"], r["test_set"]): r for r in holdout.leak_free_holdout(spark, sf_small).collect()}
    assert len(got) == 6
    live = estimates.live_zone_hour_estimates(spark, sf_small).agg(F.sum("scored_rows")).first()[0]
    assert got["linear", "all"]["rows"] == got["lasso", "all"]["rows"] == live
    study = {r["model"]: r for r in model.evaluate_predictions(spark, sf_small).collect()}
    for name in ("linear", "lasso"):
        assert got[name, "all"]["rows"] >= got[name, "trimmed"]["rows"] > 0
        assert got[name, "study"]["rmse"] == pytest.approx(study[name]["rmse"])


def test_fits_read_stored_vectors(spark, sf_small, monkeypatch, capsys):
    plans, fit = [], holdout.m.fit_regression

    def explained(train, *args, **kw):
        capsys.readouterr()
        train.explain()
        plans.append(capsys.readouterr().out)
        return fit(train, *args, **kw)

    monkeypatch.setattr(holdout.m, "fit_regression", explained)
    trips = curate.clean_trips(spark, sf_small)
    holdout.score_unseen_month(trips, curate.weather_rows(spark, sf_small), curate.holiday_calendar(spark, sf_small))
    assert len(plans) == 2 and all(re.search(r"InMemoryTableScan \[[^\]]*\bfeatures#", p) for p in plans)
