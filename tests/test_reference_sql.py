"""Every query with an exact definition matches its DuckDB reference SQL."""

import os

import pytest

import oracle
from bedside.plans import (
    audits, cohort, daily, diagnosis, first_values, kidney, matching, meld, panel, quality, sirs, timeline,
)
from bedside.sources import bmi, tables

CASES = {
    "lactulose_order_frequencies": (cohort.run_lactulose_order_frequencies, cohort.LACTULOSE_ORDER_FREQUENCIES_SQL),
    "first_day_labs_all_stays": (first_values.run_first_day_labs_all_stays, first_values.FIRST_DAY_LABS_ALL_STAYS_SQL),
    "first_reading_per_item": (first_values.run_first_reading_per_item, first_values.FIRST_READING_PER_ITEM_SQL),
    "lab_band_pairs": (meld.run_lab_band_pairs, meld.LAB_BAND_PAIRS_SQL),
    "chart_day_assignment": (daily.run_chart_day_assignment, daily.CHART_DAY_ASSIGNMENT_SQL),
    "bmi_load": (bmi.run_bmi_load, bmi.BMI_LOAD_SQL),
    "bmi_rejected_lines": (bmi.run_bmi_rejected_lines, bmi.BMI_REJECTED_LINES_SQL),
    "primary_diagnosis": (diagnosis.run_primary_diagnosis, diagnosis.PRIMARY_DIAGNOSIS_SQL),
    "diagnosis_code_counts": (diagnosis.run_diagnosis_code_counts, diagnosis.DIAGNOSIS_CODE_COUNTS_SQL),
    "search_chart_items": (audits.run_search_chart_items, audits.SEARCH_CHART_ITEMS_SQL),
    "search_chart_items_peep": (audits.run_search_chart_items_peep, audits.SEARCH_CHART_ITEMS_PEEP_SQL),
    "search_lab_items": (audits.run_search_lab_items, audits.SEARCH_LAB_ITEMS_SQL),
    "lookup_wbc_items": (audits.run_lookup_wbc_items, audits.LOOKUP_WBC_ITEMS_SQL),
    "scan_chartevents_typed": (tables.scan_chartevents_typed, tables.SCAN_CHARTEVENTS_TYPED_SQL),
    "chart_exact_dedup": (quality.run_chart_exact_dedup, quality.CHART_EXACT_DEDUP_SQL),
    "chart_latest_correction": (quality.run_chart_latest_correction, quality.CHART_LATEST_CORRECTION_SQL),
    "chart_late_recordings": (quality.run_chart_late_recordings, quality.CHART_LATE_RECORDINGS_SQL),
    "chart_text_values": (quality.run_chart_text_values, quality.CHART_TEXT_VALUES_SQL),
    "implausible_vitals": (quality.run_implausible_vitals, quality.IMPLAUSIBLE_VITALS_SQL),
    "lab_item_profile": (quality.run_lab_item_profile, quality.LAB_ITEM_PROFILE_SQL),
    "stay_day_check": (quality.run_stay_day_check, quality.STAY_DAY_CHECK_SQL),
    "nearest_chart_reading": (quality.run_nearest_chart_reading, quality.NEAREST_CHART_READING_SQL),
    "kidney_injury_stages": (kidney.run_kidney_injury_stages, kidney.KIDNEY_INJURY_STAGES_SQL),
    "daily_mortality_panel": (panel.run_daily_mortality_panel, panel.DAILY_MORTALITY_PANEL_SQL),
    "matched_controls": (matching.run_matched_controls, matching.MATCHED_CONTROLS_SQL),
    "observation_timeline": (timeline.run_observation_timeline, timeline.OBSERVATION_TIMELINE_SQL),
}

# Jobs that must return rows on the odd tables (they exercise the interesting paths).
NON_EMPTY = [
    meld.run_meld_series,
    meld.run_lab_band_pairs,
    sirs.run_sirs_score,
    cohort.run_cirrhosis_cohort,
    daily.run_sofa_daily,
    first_values.run_first_wbc,
]


@pytest.fixture(scope="module")
def odd_duck(odd):
    return oracle.duck(odd)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_on_odd_tables(spark, odd, odd_duck, name):
    run, sql = CASES[name]
    df = run(spark, odd)
    only_spark, only_duck = oracle.compare(df, sql, odd, con=odd_duck)
    assert not only_spark and not only_duck, (list(only_spark.items())[:3], list(only_duck.items())[:3])


@pytest.mark.parametrize("run", NON_EMPTY, ids=lambda run: run.__name__)
def test_returns_rows_on_odd_tables(spark, odd, run):
    assert not run(spark, odd).isEmpty()


@pytest.mark.parametrize("name", [
    "nearest_chart_reading", "lab_band_pairs", "chart_latest_correction",
    "kidney_injury_stages", "daily_mortality_panel", "matched_controls", "observation_timeline",
])
def test_matches_reference_at_scale_001(spark, sf01, name):
    run, sql = CASES[name]
    only_spark, only_duck = oracle.compare(run(spark, sf01), sql, sf01)
    assert not only_spark and not only_duck


def test_smallest_scale_runs(spark, sf001):
    assert os.path.isdir(sf001)
    run, sql = CASES["nearest_chart_reading"]
    only_spark, only_duck = oracle.compare(run(spark, sf001), sql, sf001)
    assert not only_spark and not only_duck
