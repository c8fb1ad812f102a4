"""Progressions against their SQL statement; the logistic fit against a direct fit in numpy."""

import numpy as np
import pytest
from table_checks import assert_same, data_dir

from carepath.plans.mart import readmission_mart
from carepath.plans.readmission import BUILD_TIME
from carepath.plans.research import (DIAGNOSIS_PROGRESSIONS_SQL, TERMS, adjusted_readmission_effects, diagnosis_progressions, effect_rows,
                                     logistic_fit)
from carepath.sources.tables import read_clinical


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_progressions_match_sql(spark, folder):
    assert_same(diagnosis_progressions(spark, data_dir(folder)), DIAGNOSIS_PROGRESSIONS_SQL, data_dir(folder))


def test_effects_maximise_the_likelihood(spark):
    found = {r.term: r for r in adjusted_readmission_effects(spark, data_dir("sf0.01")).collect()}
    tables = read_clinical(spark, data_dir("sf0.01"))
    rows = effect_rows(tables.encounters, readmission_mart(*tables, BUILD_TIME)).toPandas()
    x, y, b = rows[TERMS].to_numpy(), rows["y"].to_numpy(), np.array([found[t].coefficient for t in TERMS])
    p = 1 / (1 + np.exp(-x @ b))
    # At the maximum the likelihood's slope is zero in every direction.
    assert len(rows) > 500 and np.abs(x.T @ (y - p) / np.abs(x).sum(axis=0)).max() < 1e-9
    errors = np.sqrt(np.diag(np.linalg.inv((x * (p * (1 - p))[:, None]).T @ x)))
    np.testing.assert_allclose([found[t].standard_error for t in TERMS], errors, rtol=1e-6)
    np.testing.assert_allclose([found[t].odds_ratio for t in TERMS], np.exp(b))


def test_fit_of_no_rows(spark):
    none = spark.createDataFrame([], "one double, a double, y double")
    assert logistic_fit(none, ["one", "a"])[0].tolist() == [0, 0]
