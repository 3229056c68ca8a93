"""Jobs compared with their reference SQL (DuckDB) over the sf0.01 tables, in a non-UTC session."""

import os

import pytest

from wattgrid import jobs
from wattgrid.sql import analyses as A
from wattgrid.sql import grid as GS
from tests.helpers import duck, rows, sql_rows

CASES = [
    ("hourly_grid", GS.HOURLY_GRID_SQL), ("hourly_grid_reference_mode", GS.HOURLY_GRID_EXPORT_ONLY_SQL),
    ("outer_join_many", GS.OUTER_JOIN_SOLAR_SQL), ("align_series", GS.ALIGN_SERIES_SQL),
    ("local_time_columns", GS.LOCAL_TIME_COLUMNS_SQL), ("load_series", GS.LOAD_SERIES_SQL),
    ("hourly_mean", GS.HOURLY_MEAN_SQL), ("hourly_mean_aligned", GS.HOURLY_MEAN_ALIGNED_SQL),
    ("name_series", GS.NAME_SERIES_SQL), ("net_interchange_hourly", A.NET_INTERCHANGE_HOURLY_SQL),
    ("daily_energy_by_series", A.DAILY_ENERGY_SQL), ("diurnal_profile", A.DIURNAL_PROFILE_SQL),
    ("hub_monthly_generation", A.HUB_MONTHLY_SQL), ("net_load_ramps", A.NET_LOAD_RAMPS_SQL),
    ("duplicate_intervals", A.DUPLICATE_INTERVALS_SQL), ("revision_audit", A.REVISION_AUDIT_SQL),
    ("late_arrivals", A.LATE_ARRIVALS_SQL), ("operating_day_hours", A.OPERATING_DAY_HOURS_SQL),
    ("parse_instant", A.PARSE_INSTANT_SQL), ("interval_alignment_check", A.INTERVAL_ALIGNMENT_SQL),
    ("validate_staged_rows", A.VALIDATE_STAGED_ROWS_SQL), ("series_catalog", A.SERIES_CATALOG_SQL),
    ("upsert_latest_records", A.UPSERT_LATEST_SQL), ("payload_status_summary", A.PAYLOAD_STATUS_SQL),
    ("interchange_reconciliation", A.INTERCHANGE_RECONCILIATION_SQL), ("missing_intervals", A.MISSING_INTERVALS_SQL),
    ("opr_date_consistency", A.OPR_DATE_CONSISTENCY_SQL), ("write_partitioned_raw", A.WRITE_PARTITIONED_RAW_SQL),
    ("grid_series_completeness", A.GRID_SERIES_COMPLETENESS_SQL),
    ("hourly_grid_current", A.HOURLY_GRID_CURRENT_SQL), ("widen_generation", A.WIDEN_GENERATION_SQL),
    ("hourly_grid_filled", A.HOURLY_GRID_FILLED_SQL), ("split_date_ranges", A.SPLIT_DATE_RANGES_SQL),
    ("report_requests", A.REPORT_REQUESTS_SQL), ("default_run_requests", A.DEFAULT_RUN_REQUESTS_SQL),
    ("pending_requests", A.PENDING_REQUESTS_SQL), ("range_coverage", A.RANGE_COVERAGE_SQL),
    ("peak_load_days", A.PEAK_LOAD_DAYS_SQL), ("outage_runs", A.OUTAGE_RUNS_SQL),
    ("approx_top_resources", A.APPROX_TOP_RESOURCES_SQL), ("flag_outlier_values", A.FLAG_OUTLIER_VALUES_SQL),
    ("parse_number", A.PARSE_NUMBER_SQL), ("floor_hour", A.FLOOR_HOUR_SQL), ("drop_time_zone", A.DROP_TIME_ZONE_SQL),
    ("dedupe_staged_rows", A.DEDUPE_SQL), ("write_raw_table", A.WRITE_RAW_TABLE_SQL),
    ("stream_hourly_interchange", GS.HOURLY_MEAN_SQL), ("stream_upsert_latest", A.UPSERT_LATEST_SQL),
    ("stream_validate_rows", A.STREAM_VALIDATE_ROWS_SQL), ("hourly_grid_local_day", A.HOURLY_GRID_LOCAL_DAY_SQL),
    ("write_result_table", GS.HOURLY_GRID_SQL), ("interchange_5min", GS.INTERCHANGE_5MIN_SQL),
    ("filter_equals", GS.FILTER_EQUALS_SQL), ("filter_interchange", GS.FILTER_INTERCHANGE_SQL),
    ("project_measures", GS.PROJECT_MEASURES_SQL), ("read_raw_table", A.READ_RAW_TABLE_SQL),
    ("stream_late_arrivals", A.LATE_ARRIVALS_SQL), ("stale_series", A.STALE_SERIES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, session_zone, data_dir, name, sql):
    session_zone("Asia/Kolkata")
    tables = os.path.join(data_dir, "sf0.01")
    assert rows(getattr(jobs, name)(spark, tables)) == sql_rows(duck(tables), sql)
