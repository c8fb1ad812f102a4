"""Report jobs against their SQL statements, on clean and odd tables."""

from __future__ import annotations

import pytest
from table_checks import assert_same, data_dir

from carepath.plans import reports as P

JOBS = [
    (P.readmission_rate_by_month, P.READMISSION_RATE_BY_MONTH_SQL),
    (P.readmission_rate_by_admission_type, P.READMISSION_RATE_BY_ADMISSION_TYPE_SQL),
    (P.readmission_rate_by_diagnosis_code, P.READMISSION_RATE_BY_DIAGNOSIS_CODE_SQL),
    (P.readmission_rate_by_dx_count, P.READMISSION_RATE_BY_DX_COUNT_SQL),
    (P.readmission_rate_by_min_spo2, P.READMISSION_RATE_BY_MIN_SPO2_SQL),
    (P.readmission_rate_by_encounter_type, P.READMISSION_RATE_BY_ENCOUNTER_TYPE_SQL),
    (P.days_to_readmission_distribution, P.DAYS_TO_READMISSION_DISTRIBUTION_SQL),
    (P.patient_readmission_summary, P.PATIENT_READMISSION_SUMMARY_SQL),
    (P.top_readmitted_patients, P.TOP_READMITTED_PATIENTS_SQL),
    (P.top_diagnosis_codes, P.TOP_DIAGNOSIS_CODES_SQL),
    (P.diagnosis_code_pairs, P.DIAGNOSIS_CODE_PAIRS_SQL),
    (P.return_type_matrix, P.RETURN_TYPE_MATRIX_SQL),
    (P.patient_stay_timeline, P.PATIENT_STAY_TIMELINE_SQL),
    (P.feature_means_by_outcome, P.FEATURE_MEANS_BY_OUTCOME_SQL),
    (P.open_stay_code_match, P.OPEN_STAY_CODE_MATCH_SQL),
    (P.vitals_daily_summary, P.VITALS_DAILY_SUMMARY_SQL),
    (P.final_window_coverage, P.FINAL_WINDOW_COVERAGE_SQL),
    (P.follow_up_censoring, P.FOLLOW_UP_CENSORING_SQL),
    (P.readmission_rate_by_prior_stays, P.READMISSION_RATE_BY_PRIOR_STAYS_SQL),
    (P.vitals_trend_final_24h, P.VITALS_TREND_FINAL_24H_SQL),
    (P.first_year_returns_by_cohort, P.FIRST_YEAR_RETURNS_BY_COHORT_SQL),
    (P.readmission_rate_by_discharge_weekday, P.READMISSION_RATE_BY_DISCHARGE_WEEKDAY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_report_matches_sql(spark, folder, job, sql):
    root = data_dir(folder)
    assert_same(job(spark, root), sql, root)
