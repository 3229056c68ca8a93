"""Runnable jobs: each takes a session and a folder of staged Parquet tables and returns a DataFrame.

These are the entry points a scheduler calls.  Each reads the tables it needs
from ``tables_dir`` (``<tables_dir>/<name>.parquet``), runs the library's
operators, and, where the job persists something, writes under the session's
shared checkpoint folder and returns what it wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgrid.operators import series as S
from wattgrid.operators import joins as J
from wattgrid.plans import grid as G
from wattgrid.session import materialize, work_path
from wattgrid.sources import tables as TB


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return TB.read_table(spark, tables_dir, name)


def _raw(spark: SparkSession, tables_dir: str):
    return _t(spark, tables_dir, "load_rows"), _t(spark, tables_dir, "gen_rows"), _t(spark, tables_dir, "trans_rows")


# --- hourly grid -----------------------------------------------------------

def hourly_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the hourly grid, save it (replacing the previous result) and return it read back in order."""
    grid = G.hourly_grid(*_raw(spark, tables_dir))
    path = work_path(spark, "hourly_grid")
    TB.write_result_table(grid, path, fmt="parquet")
    return TB.read_result_table(spark, path, fmt="parquet")


def hourly_grid_reference_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly grid with the export-only interchange list, saved and read back, for comparison runs."""
    grid = G.hourly_grid(*_raw(spark, tables_dir), interchange_items=(S.EXPORT_ITEM, S.EXPORT_ITEM))
    path = work_path(spark, "hourly_grid_reference_mode")
    TB.write_result_table(grid, path, fmt="parquet")
    return TB.read_result_table(spark, path, fmt="parquet")


def write_result_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the hourly grid as CSV with a header, replacing the previous one, and read it back typed."""
    path = work_path(spark, "result_csv")
    TB.write_result_table(G.hourly_grid(*_raw(spark, tables_dir), ordered=True), path, fmt="csv")
    return TB.read_result_table(spark, path, fmt="csv")


def order_by_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    grid = G.hourly_grid(*_raw(spark, tables_dir), ordered=False).select(
        "INTERVAL_END_GMT", "LOAD", "IMP_HOURLY_AVG", "EXP_HOURLY_AVG", "INTERVAL_END_PST")
    return G.numbered_by_interval(grid)


def hourly_grid_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.hourly_grid_current(*_raw(spark, tables_dir))


def hourly_grid_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.hourly_grid_filled(*_raw(spark, tables_dir))


def fill_short_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.fill_short_gaps(G.hourly_grid_filled(*_raw(spark, tables_dir)), max_gap_hours=3)


def widen_generation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.widen_generation(_t(spark, tables_dir, "gen_rows"))


def outer_join_many(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three hubs' solar series joined on their six shared text keys (null keys match)."""
    gen = _t(spark, tables_dir, "gen_rows")
    keys = list(S.GEN_JOIN_KEYS)
    frames = [
        S.filter_equals(S.filter_equals(gen, "RENEWABLE_TYPE", "Solar"), "TRADING_HUB", hub)
        .select(*keys, S.parse_number("VALUE").alias(f"SOLAR_{hub}"))
        for hub in S.HUBS
    ]
    return J.outer_join_many(frames, keys)


def align_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly imports, exports and load full-outer-joined on the UTC instant (null keys match)."""
    load_rows, _, trans_rows = _raw(spark, tables_dir)
    means = S.hourly_mean(trans_rows)
    imp = means.where(F.col("direction") == "IMP").select(
        F.col("HOUR").alias("INTERVAL_END_GMT"), F.col("HOURLY_AVG").alias("IMP_HOURLY_AVG"))
    exp = means.where(F.col("direction") == "EXP").select(
        F.col("HOUR").alias("INTERVAL_END_GMT"), F.col("HOURLY_AVG").alias("EXP_HOURLY_AVG"))
    load = S.load_series(load_rows).select("INTERVAL_END_GMT", "LOAD")
    return J.outer_join_many([imp, exp, load], ["INTERVAL_END_GMT"])


def local_time_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    from wattgrid.functions import pacific_offset_hours, parse_instant, to_pacific
    ends = (_t(spark, tables_dir, "load_rows").select(parse_instant("INTERVAL_END_GMT").alias("INTERVAL_END_GMT"))
            .where(F.col("INTERVAL_END_GMT").isNotNull()).distinct())
    return ends.select("INTERVAL_END_GMT", to_pacific("INTERVAL_END_GMT").alias("INTERVAL_END_PST"),
                       pacific_offset_hours("INTERVAL_END_GMT").alias("pst_offset_hours"))


# --- series selection ------------------------------------------------------

def load_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.load_series(_t(spark, tables_dir, "load_rows"))


def interchange_5min(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.interchange_5min(_t(spark, tables_dir, "trans_rows"))


def hourly_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.hourly_mean(_t(spark, tables_dir, "trans_rows")).select("direction", "HOUR", "HOURLY_AVG", "n_values")


def hourly_mean_aligned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.hourly_mean(_t(spark, tables_dir, "trans_rows"), hour_ending=True).select(
        "direction", "HOUR_ENDING", "HOURLY_AVG", "n_values")


def filter_equals(spark: SparkSession, tables_dir: str, table: str = "gen_rows",
                  column: str = "TRADING_HUB", value: str | None = "SP15") -> DataFrame:
    return S.filter_equals(_t(spark, tables_dir, table), column, value)


def filter_interchange(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.filter_interchange(_t(spark, tables_dir, "trans_rows"))


def name_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.name_series(*_raw(spark, tables_dir))


def project_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.project_measures(_t(spark, tables_dir, "load_rows"))


# --- landed payloads -------------------------------------------------------

def _payloads(spark: SparkSession, tables_dir: str, feed: str | None = None) -> DataFrame:
    payloads = _t(spark, tables_dir, "payloads")
    return payloads if feed is None else payloads.where(F.col("feed") == feed)


def _parsed(spark: SparkSession, tables_dir: str, feed: str | None = None) -> DataFrame:
    """The records of all landed reports, or of one feed's, decoded once and stored."""
    from wattgrid.sources import reports as R
    return materialize(R.parse_payloads(_payloads(spark, tables_dir, feed)))


def extract_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    from wattgrid.sources import reports as R
    return R.extract_archives(_payloads(spark, tables_dir))


def xml_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    from wattgrid.sources import reports as R
    return R.xml_records(_payloads(spark, tables_dir))


def discover_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    from wattgrid.plans import ingest as I
    return I.discover_fields(_parsed(spark, tables_dir))


def payload_field_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    from wattgrid.plans import ingest as I
    return I.payload_field_coverage(_parsed(spark, tables_dir))


def drop_missing_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    from wattgrid.plans import ingest as I
    return I.drop_missing_payloads(_payloads(spark, tables_dir))


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    from wattgrid.plans import ingest as I
    return I.preview_rows(_parsed(spark, tables_dir, "load"), feed="load", n=5)


def append_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    from wattgrid.plans import ingest as I
    return I.append_batches(_parsed(spark, tables_dir, "gen"), feed="gen")


def payload_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    from wattgrid.plans import ingest as I
    return I.payload_status_summary(_t(spark, tables_dir, "payloads"))


def ingest_landed_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage all landed payloads into per-feed tables with a quarantine; return the staged rows."""
    from wattgrid.plans import ingest as I
    paths = I.ingest_landed_payloads(spark, _payloads(spark, tables_dir), work_path(spark, "staged"))
    return I.staged_union(spark, paths)


def stage_xml_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read a folder of plain XML reports into records; the folder is built from the landed archives.

    The names of unreadable files are saved beside it.
    """
    from wattgrid.plans import ingest as I
    from wattgrid.sources import reports as R
    folder = work_path(spark, "xml_files")
    I.write_xml_files(R.extract_archives(_payloads(spark, tables_dir)), folder)
    records, unreadable = I.stage_xml_files(spark, folder)
    unreadable.write.parquet(f"{folder}_unreadable")
    return records


# --- request windows ---------------------------------------------------------

def split_date_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request windows of every requested range; rejected ranges are saved with their reason."""
    from wattgrid.operators import windows as W
    ranges = _t(spark, tables_dir, "fetch_ranges")
    W.rejected_ranges(ranges).write.mode("overwrite").parquet(work_path(spark, "rejected_ranges"))
    return W.split_date_ranges(ranges).select(
        "range_id", "window_no", "window_start", "window_end", "window_start_text", "window_end_text")


def report_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every report request of every range; rejected ranges are saved with their reason."""
    from wattgrid.operators import windows as W
    ranges, feeds = _t(spark, tables_dir, "fetch_ranges"), _t(spark, tables_dir, "feeds")
    W.rejected_requests(ranges, feeds).write.mode("overwrite").parquet(work_path(spark, "rejected_requests"))
    return W.report_requests(ranges, feeds)


def default_run_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The requests of the standard run: 2019-01-01 to 2019-03-02 in 20-day windows, every feed."""
    from wattgrid.operators import windows as W
    feeds = _t(spark, tables_dir, "feeds")
    ranges = spark.range(1).select(
        F.lit(0).cast("bigint").alias("range_id"), F.lit(None).cast("string").alias("feed"),
        F.lit("2019-01-01").alias("start_date"), F.lit("2019-03-02").alias("end_date"),
        F.lit(20).alias("window_size"))
    return W.report_requests(ranges, feeds).drop("range_id")


def pending_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    from wattgrid.operators import windows as W
    requests = W.report_requests(_t(spark, tables_dir, "fetch_ranges"), _t(spark, tables_dir, "feeds"))
    return W.pending_requests(requests, _t(spark, tables_dir, "payloads"))


def range_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    from wattgrid.operators import windows as W
    requests = W.report_requests(_t(spark, tables_dir, "fetch_ranges"), _t(spark, tables_dir, "feeds"))
    return W.range_coverage(requests, _t(spark, tables_dir, "payloads"))


# --- analyses ----------------------------------------------------------------

def _A():
    from wattgrid.plans import analytics
    return analytics


def net_interchange_hourly(spark, tables_dir):
    return _A().net_interchange_hourly(_t(spark, tables_dir, "trans_rows"))


def net_load_ramps(spark, tables_dir):
    return _A().net_load_ramps(_t(spark, tables_dir, "load_rows"), _t(spark, tables_dir, "gen_rows"))


def daily_energy_by_series(spark, tables_dir):
    return _A().daily_energy_by_series(*_raw(spark, tables_dir))


def missing_intervals(spark, tables_dir):
    return _A().missing_intervals(*_raw(spark, tables_dir))


def outage_runs(spark, tables_dir):
    return _A().outage_runs(*_raw(spark, tables_dir))


def duplicate_intervals(spark, tables_dir):
    return _A().duplicate_intervals(_t(spark, tables_dir, "trans_rows"))


def revision_audit(spark, tables_dir):
    return _A().revision_audit(_t(spark, tables_dir, "trans_rows"))


def late_arrivals(spark, tables_dir):
    return _A().late_arrivals(_t(spark, tables_dir, "trans_rows"), threshold_hours=48.0)


def operating_day_hours(spark, tables_dir):
    return _A().operating_day_hours(_t(spark, tables_dir, "load_rows"))


def hourly_grid_local_day(spark, tables_dir):
    """The current hourly grid summed per US Pacific operating day (23-, 24- and 25-hour days)."""
    return _A().grid_local_day_energy(G.hourly_grid_current(*_raw(spark, tables_dir)))


def peak_load_days(spark, tables_dir):
    return _A().peak_load_days(_t(spark, tables_dir, "load_rows"))


def interval_alignment_check(spark, tables_dir):
    return _A().interval_alignment_check(*_raw(spark, tables_dir))


def hub_monthly_generation(spark, tables_dir):
    return _A().hub_monthly_generation(_t(spark, tables_dir, "gen_rows"))


def diurnal_profile(spark, tables_dir):
    return _A().diurnal_profile(*_raw(spark, tables_dir))


def interchange_reconciliation(spark, tables_dir):
    return _A().interchange_reconciliation(_t(spark, tables_dir, "trans_rows"))


def flag_outlier_values(spark, tables_dir):
    return _A().flag_outlier_values(_t(spark, tables_dir, "trans_rows"))


def approx_value_quantiles(spark, tables_dir):
    return _A().approx_value_quantiles(_t(spark, tables_dir, "trans_rows"))


def approx_daily_resources(spark, tables_dir):
    return _A().approx_daily_resources(_t(spark, tables_dir, "trans_rows"))


def approx_top_resources(spark, tables_dir):
    return _A().approx_top_resources(_t(spark, tables_dir, "trans_rows"), threshold=0.01)


def series_catalog(spark, tables_dir):
    return _A().series_catalog(*_raw(spark, tables_dir))


def opr_date_consistency(spark, tables_dir):
    return _A().opr_date_consistency(_t(spark, tables_dir, "load_rows"), _t(spark, tables_dir, "gen_rows"))


# --- typing checks, validation and table maintenance -----------------------------

def _M():
    from wattgrid.plans import maintenance
    return maintenance


def parse_number(spark, tables_dir):
    return _M().parse_number_table(*_raw(spark, tables_dir))


def parse_instant(spark, tables_dir):
    return _M().parse_instant_table(*_raw(spark, tables_dir))


def floor_hour(spark, tables_dir):
    return _M().floor_hour_table(_t(spark, tables_dir, "trans_rows"))


def drop_time_zone(spark, tables_dir):
    """Zone-free UTC readings of generation ends, written and read back."""
    path = work_path(spark, "wall_utc")
    _M().drop_time_zone_table(_t(spark, tables_dir, "gen_rows")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def validate_staged_rows(spark, tables_dir):
    """Write clean and quarantined staged rows; return the quarantine."""
    load_rows, gen_rows, trans_rows = _raw(spark, tables_dir)
    paths = _M().validate_staged_rows(
        spark, {"load_rows": load_rows, "gen_rows": gen_rows, "trans_rows": trans_rows},
        work_path(spark, "validated"))
    return _M().read_quarantine(spark, paths["quarantine"]).select("table_name", "payload_id", "record_pos", "reason")


def quarantine_summary(spark, tables_dir):
    """Rejections per kind, feed and reason: unreadable payloads and staged rows failing validation."""
    from wattgrid.plans import ingest as I
    from wattgrid.sources import reports as R
    load_rows, gen_rows, trans_rows = _raw(spark, tables_dir)
    paths = _M().validate_staged_rows(
        spark, {"load_rows": load_rows, "gen_rows": gen_rows, "trans_rows": trans_rows},
        work_path(spark, "validated"))
    records = _M().read_quarantine(spark, paths["quarantine"]).select(
        F.lit("record").alias("kind"), F.regexp_replace("table_name", "_rows$", "").alias("feed"),
        "reason", "fetched_at")
    # Not stored, since only the few unreadable payloads are kept.
    payloads = I.quarantined_payloads(R.parse_payloads(_payloads(spark, tables_dir))).select(
        F.lit("payload").alias("kind"), "feed", "reason", "fetched_at")
    return records.unionByName(payloads).groupBy("kind", "feed", "reason").agg(
        F.count(F.lit(1)).alias("count"), F.min("fetched_at").alias("first_seen"))


def dedupe_staged_rows(spark, tables_dir):
    path = work_path(spark, "deduped_trans_rows")
    _M().dedupe_staged_rows(_t(spark, tables_dir, "trans_rows"), path)
    return spark.read.parquet(path)


def write_raw_table(spark, tables_dir):
    path = work_path(spark, "raw_trans_rows")
    TB.write_raw_table(_t(spark, tables_dir, "trans_rows"), path)
    return TB.read_raw_table(spark, path)


def read_raw_table(spark, tables_dir):
    from os.path import join
    return TB.read_raw_table(spark, join(tables_dir, "gen_rows.parquet"))


def write_partitioned_raw(spark, tables_dir):
    path = work_path(spark, "trans_rows_by_day")
    TB.write_partitioned_raw(_t(spark, tables_dir, "trans_rows"), path)
    return TB.partition_row_counts(spark, path)


def upsert_latest_records(spark, tables_dir):
    """Merge all staged interchange records into a current-value store and return its table."""
    store = work_path(spark, "current_trans")
    _M().merge_latest(spark, _t(spark, tables_dir, "trans_rows"), store)
    return _M().read_current(spark, store)


def refresh_hourly_grid(spark, tables_dir):
    """Stage landed payloads, rebuild the hourly grid from staged plus landed rows, save and return it."""
    from wattgrid.plans import ingest as I
    from wattgrid.sources.tables import FEED_TABLES
    staged_root = work_path(spark, "refresh_staged")
    paths = I.ingest_landed_payloads(spark, _payloads(spark, tables_dir), staged_root)
    tables = {}
    for feed, table in FEED_TABLES.items():
        base = _t(spark, tables_dir, table)
        landed = I.read_staged(spark, paths[table]).select(*base.columns)
        tables[table] = base.unionByName(landed)
    # Not ordered here, since reading the saved grid back orders it.
    grid = G.hourly_grid(tables["load_rows"], tables["gen_rows"], tables["trans_rows"], ordered=False)
    out = work_path(spark, "refresh_grid")
    TB.write_result_table(grid, out, fmt="parquet")
    return TB.read_result_table(spark, out, fmt="parquet")


def _merged_grid(spark, tables_dir, changes_path=None):
    """The store of the staged tables' current grid with the records of the landed payloads merged in."""
    from wattgrid.plans import ingest as I
    from wattgrid.plans.incremental import GridStore
    from wattgrid.sources.tables import FEED_TABLES
    load_rows, gen_rows, trans_rows = _raw(spark, tables_dir)
    store = GridStore(spark, work_path(spark, "grid_store"))
    store.initialize(load_rows, gen_rows, trans_rows)
    paths = I.ingest_landed_payloads(spark, _payloads(spark, tables_dir), work_path(spark, "incremental_staged"))
    base = {"load_rows": load_rows, "gen_rows": gen_rows, "trans_rows": trans_rows}
    store.merge({t: I.read_staged(spark, paths[t]).select(*base[t].columns) for t in FEED_TABLES.values()},
                changes_path)
    return store


def incremental_hourly_grid(spark, tables_dir):
    """Save the current grid of the staged tables, merge in the records of the landed payloads, return it."""
    return _merged_grid(spark, tables_dir).read_grid()


def hourly_grid_changes(spark, tables_dir):
    """What the records of the landed payloads change in the current grid of the staged tables."""
    path = work_path(spark, "grid_changes")
    _merged_grid(spark, tables_dir, path)
    return spark.read.parquet(path)


# --- streaming ----------------------------------------------------------------

def _S():
    from wattgrid.streaming import jobs as streaming
    return streaming


def _path(tables_dir, name):
    from os.path import join
    return join(tables_dir, f"{name}.parquet")


def stream_hourly_interchange(spark, tables_dir):
    result = work_path(spark, "stream_hourly")
    _S().stream_hourly_interchange(spark, _path(tables_dir, "trans_rows"), result, work_path(spark, "ckpt"))
    return spark.read.schema(_S().HOURLY_SCHEMA).parquet(result).drop("month")


def stream_late_arrivals(spark, tables_dir):
    """Lateness per UTC day maintained from a stream of staged interchange records."""
    result = work_path(spark, "stream_late")
    _S().stream_late_arrivals(spark, _path(tables_dir, "trans_rows"), result, work_path(spark, "ckpt"))
    return spark.read.schema(_S().LATENESS_SCHEMA).parquet(result).drop("month")


def stream_upsert_latest(spark, tables_dir):
    store = work_path(spark, "stream_current")
    _S().stream_upsert_latest(spark, _path(tables_dir, "trans_rows"), store, work_path(spark, "ckpt"))
    return _M().read_current(spark, store)


def stream_validate_rows(spark, tables_dir):
    out = work_path(spark, "stream_validated")
    _S().stream_validate_rows(spark, _path(tables_dir, "trans_rows"), "trans_rows", out, work_path(spark, "ckpt"))
    from os.path import join
    return spark.read.parquet(join(out, "quarantine")).select("table_name", "payload_id", "record_pos", "reason")


def stream_ingest_payloads(spark, tables_dir):
    from wattgrid.plans import ingest as I
    from wattgrid.sources.tables import FEED_TABLES
    from os.path import join
    root = work_path(spark, "stream_staged")
    _S().stream_ingest_payloads(spark, _path(tables_dir, "payloads"), root, work_path(spark, "ckpt"))
    return I.staged_union(spark, {t: join(root, t) for t in FEED_TABLES.values()})


def stream_refresh_hourly_grid(spark, tables_dir):
    from wattgrid.plans.incremental import GridStore
    root = work_path(spark, "stream_grid")
    sources = {t: _path(tables_dir, t) for t in ("load_rows", "gen_rows", "trans_rows")}
    _S().stream_refresh_hourly_grid(spark, sources, root, work_path(spark, "ckpt"))
    return GridStore(spark, root).read_grid()


def load_forecast_day_ahead(spark, tables_dir):
    """Fit the day-ahead load model on all but the last tenth of hours and forecast those hours."""
    from wattgrid.plans.forecast import load_forecast_day_ahead as forecast
    return forecast(spark, _t(spark, tables_dir, "load_rows"), work_path(spark, "load_forecast"))


def stale_series(spark, tables_dir):
    """Per named series: latest valid interval end and its lag behind the latest end of its table."""
    return _A().stale_series(*_raw(spark, tables_dir))


def grid_series_completeness(spark, tables_dir):
    """Per UTC day and named series: delivered intervals against the day's expected slots."""
    return _A().grid_series_completeness(*_raw(spark, tables_dir))


# --- studies, histories and repairs -------------------------------------------------

def representative_days(spark, tables_dir):
    """Twelve real days that best stand for all complete days of the grid."""
    from wattgrid.plans import studies
    return studies.representative_days(fill_short_gaps(spark, tables_dir), k=12)


def interchange_response(spark, tables_dir):
    """Per month, how hourly net imports follow load, wind and solar."""
    from wattgrid.plans import studies
    return studies.interchange_response(hourly_grid_current(spark, tables_dir))


def renewable_share_daily(spark, tables_dir):
    """Solar and wind energy as a share of load energy per Pacific operating day."""
    from wattgrid.plans import studies
    return studies.renewable_share_daily(hourly_grid_current(spark, tables_dir))


def _named_tables(spark, tables_dir):
    return dict(zip(("load_rows", "gen_rows", "trans_rows"), _raw(spark, tables_dir)))


def series_value_history(spark, tables_dir):
    """Every value each series had, with the time during which it was the latest known."""
    from wattgrid.plans import history
    return history.value_history(_named_tables(spark, tables_dir))


def withdraw_fetches(spark, tables_dir):
    """Take all fetches made on a Wednesday back out and report the values that take their place."""
    from wattgrid.plans import history
    return history.withdraw_fetches(spark, _named_tables(spark, tables_dir), history.fetched_on_weekday(),
                                    work_path(spark, "withdrawn"))


def gap_refetch_requests(spark, tables_dir):
    """Report requests for exactly the days on which a named series has missing intervals."""
    from wattgrid.plans import refetch
    return refetch.gap_refetch_requests(*_raw(spark, tables_dir), _t(spark, tables_dir, "feeds"))


def repair_series_names(spark, tables_dir):
    """Save the staged tables with every name in its usual spelling and report the other spellings."""
    from wattgrid.plans import names
    return names.repair_series_names(spark, _named_tables(spark, tables_dir), work_path(spark, "repaired_names"))


def estimate_missing_hours(spark, tables_dir):
    """Save the hourly grid with every missing value estimated and return the estimates of all values."""
    from wattgrid.plans import estimates
    return estimates.estimate_missing_hours(spark, hourly_grid_filled(spark, tables_dir), work_path(spark, "completed_grid"))


def forecast_training_table(spark, tables_dir):
    """Training rows for day-ahead forecasts of every named series, with what was known a day ahead."""
    from wattgrid.plans import training
    return training.forecast_training_table(*_raw(spark, tables_dir))
