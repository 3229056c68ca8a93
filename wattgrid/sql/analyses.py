"""Reference SQL for the series analyses, request windows and table checks."""

from wattgrid.sql.fragments import inst, is_missing, is_number, num, num_lenient, pacific, status
from wattgrid.sql.grid import HOURLY_MEAN_SQL

# Named series rows with fetch order, as text.
NAMED_ROWS_SQL = """
SELECT 'LOAD' AS series, payload_id, record_pos, fetched_at, OPR_DATE, INTERVAL_NUM, INTERVAL_START_GMT,
       INTERVAL_END_GMT, VALUE FROM load_rows WHERE RESOURCE_NAME = 'CA ISO-TAC'
UNION ALL
SELECT upper(RENEWABLE_TYPE) || '_' || TRADING_HUB, payload_id, record_pos, fetched_at, OPR_DATE, INTERVAL_NUM,
       INTERVAL_START_GMT, INTERVAL_END_GMT, VALUE
FROM gen_rows WHERE TRADING_HUB IN ('NP15', 'SP15', 'ZP26') AND RENEWABLE_TYPE IN ('Solar', 'Wind')
UNION ALL
SELECT CASE DATA_ITEM WHEN 'ISO_TOT_IMP_MW' THEN 'IMP_HOURLY_AVG' ELSE 'EXP_HOURLY_AVG' END, payload_id, record_pos,
       fetched_at, OPR_DATE, INTERVAL_NUM, INTERVAL_START_GMT, INTERVAL_END_GMT, VALUE
FROM trans_rows WHERE DATA_ITEM IN ('ISO_TOT_IMP_MW', 'ISO_TOT_EXP_MW') AND RESOURCE_NAME = 'Caiso_Totals'
"""

CURRENT_SQL = f"""
SELECT series, {inst('INTERVAL_END_GMT')} AS t, INTERVAL_END_GMT AS end_text, OPR_DATE, {num('VALUE')} AS value
FROM (SELECT * FROM ({NAMED_ROWS_SQL})
      QUALIFY row_number() OVER (PARTITION BY series, INTERVAL_END_GMT
                                 ORDER BY fetched_at DESC, payload_id DESC, record_pos DESC) = 1)
WHERE {inst('INTERVAL_END_GMT')} IS NOT NULL
"""

NET_INTERCHANGE_HOURLY_SQL = f"""
SELECT HOUR, max(CASE WHEN direction = 'IMP' THEN HOURLY_AVG END) AS imp,
       max(CASE WHEN direction = 'EXP' THEN HOURLY_AVG END) AS exp,
       max(CASE WHEN direction = 'IMP' THEN HOURLY_AVG END) - max(CASE WHEN direction = 'EXP' THEN HOURLY_AVG END) AS net
FROM ({HOURLY_MEAN_SQL}) GROUP BY HOUR
"""

DAILY_ENERGY_SQL = f"""
SELECT series, OPR_DATE, count(*) AS intervals, count(value) AS valued,
       sum(value * CASE WHEN series IN ('IMP_HOURLY_AVG', 'EXP_HOURLY_AVG') THEN 5.0 / 60 ELSE 1.0 END) AS energy_mwh
FROM ({CURRENT_SQL}) WHERE OPR_DATE IS NOT NULL GROUP BY 1, 2
"""

DIURNAL_PROFILE_SQL = f"""
SELECT series, strftime({pacific('t')}, '%Y-%m') AS month, CAST(hour({pacific('t')}) AS INTEGER) AS local_hour,
       avg(value) AS mean_mw, count(*) AS n
FROM ({CURRENT_SQL}) WHERE value IS NOT NULL GROUP BY 1, 2, 3
"""

HUB_MONTHLY_SQL = f"""
SELECT series, strftime({pacific('t')}, '%Y-%m') AS month, count(*) AS hours, sum(value) AS energy_mwh,
       max(value) AS peak_mw, arg_min(t, (CASE WHEN value IS NULL THEN NULL ELSE -value END, t)) AS peak_end
FROM ({CURRENT_SQL}) WHERE series NOT IN ('LOAD', 'IMP_HOURLY_AVG', 'EXP_HOURLY_AVG') GROUP BY 1, 2
"""

NET_LOAD_RAMPS_SQL = f"""
WITH w AS (
  SELECT t,
         max(CASE WHEN series = 'LOAD' THEN value END) AS LOAD,
         CASE WHEN count(CASE WHEN series <> 'LOAD' AND value IS NOT NULL THEN 1 END) = 6
              THEN sum(CASE WHEN series <> 'LOAD' THEN value END) END AS renewables
  FROM ({CURRENT_SQL}) WHERE series NOT IN ('IMP_HOURLY_AVG', 'EXP_HOURLY_AVG') GROUP BY t),
n AS (SELECT t, LOAD, renewables, LOAD - renewables AS net_load FROM w)
SELECT a.t AS INTERVAL_END_GMT, a.LOAD, a.renewables, a.net_load, a.net_load - b.net_load AS ramp,
       CASE WHEN a.LOAD IS NULL OR a.LOAD = 0 THEN NULL ELSE a.renewables / a.LOAD END AS share
FROM n a LEFT JOIN n b ON b.t = a.t - INTERVAL 1 HOUR
"""

_KEY = "RESOURCE_NAME, DATA_ITEM, MARKET_RUN_ID, INTERVAL_END_GMT"

DUPLICATE_INTERVALS_SQL = f"""
SELECT {_KEY}, count(*) AS rows, count(DISTINCT payload_id) AS fetches,
       count(DISTINCT (payload_id, record_pos, fetched_at, RESOURCE_NAME, DATA_ITEM, OPR_DATE, INTERVAL_NUM,
                       INTERVAL_START_GMT, INTERVAL_END_GMT, MARKET_RUN_ID, VALUE)) AS distinct_rows,
       count(DISTINCT VALUE) + max(CASE WHEN VALUE IS NULL THEN 1 ELSE 0 END) AS distinct_values,
       count(DISTINCT VALUE) + max(CASE WHEN VALUE IS NULL THEN 1 ELSE 0 END) > 1 AS conflicting
FROM trans_rows WHERE INTERVAL_END_GMT IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""

REVISION_AUDIT_SQL = f"""
SELECT {_KEY}, count(DISTINCT payload_id) AS fetches,
       arg_min(struct_pack(v := VALUE), (fetched_at, payload_id, record_pos)).v AS first_value,
       arg_max(struct_pack(v := VALUE), (fetched_at, payload_id, record_pos)).v AS latest_value,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS latest_fetched_at,
       arg_min(struct_pack(v := VALUE), (fetched_at, payload_id, record_pos)).v IS DISTINCT FROM
           arg_max(struct_pack(v := VALUE), (fetched_at, payload_id, record_pos)).v AS changed,
       epoch_us(max(fetched_at) - min(fetched_at)) / 3600e6 AS delay_hours
FROM trans_rows WHERE INTERVAL_END_GMT IS NOT NULL GROUP BY ALL HAVING count(DISTINCT payload_id) >= 2
"""

LATE_ARRIVALS_SQL = f"""
SELECT CAST(t AS DATE) AS end_date, count(*) AS rows, count(CASE WHEN h > 48 THEN 1 END) AS late_rows,
       max(h) AS max_lateness_hours, avg(h) AS mean_lateness_hours
FROM (SELECT {inst('INTERVAL_END_GMT')} AS t, epoch_us(fetched_at - {inst('INTERVAL_END_GMT')}) / 3600e6 AS h
      FROM trans_rows) WHERE t IS NOT NULL GROUP BY 1
"""

OPERATING_DAY_HOURS_SQL = f"""
SELECT d AS OPR_DATE, count(DISTINCT t) AS intervals,
       CAST(date_diff('hour', timezone('UTC', timezone('America/Los_Angeles', CAST(d AS TIMESTAMP))),
                      timezone('UTC', timezone('America/Los_Angeles', CAST(d + 1 AS TIMESTAMP)))) AS INTEGER) AS expected,
       max(n) AS max_interval_num,
       count(DISTINCT t) = date_diff('hour', timezone('UTC', timezone('America/Los_Angeles', CAST(d AS TIMESTAMP))),
                      timezone('UTC', timezone('America/Los_Angeles', CAST(d + 1 AS TIMESTAMP)))) AS complete
FROM (SELECT TRY_CAST(OPR_DATE AS DATE) AS d, {inst('INTERVAL_END_GMT')} AS t,
             CASE WHEN regexp_matches(INTERVAL_NUM, '^[+-]?[0-9]+$') THEN TRY_CAST(INTERVAL_NUM AS INTEGER) END AS n
      FROM load_rows WHERE RESOURCE_NAME = 'CA ISO-TAC' AND regexp_matches(OPR_DATE, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$'))
WHERE d IS NOT NULL GROUP BY d
"""


def _all_rows(cols: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, {cols} FROM {t}" for t in ("load_rows", "gen_rows", "trans_rows"))


PARSE_NUMBER_SQL = f"""
SELECT table_name, payload_id, record_pos, {num_lenient('VALUE')} AS value, {status('VALUE')} AS status
FROM ({_all_rows('payload_id, record_pos, VALUE')})
"""

PARSE_INSTANT_SQL = f"""
SELECT table_name, payload_id, record_pos, s AS start_utc, e AS end_utc,
       CAST(trunc(epoch_us(e - s) / 60e6) AS INTEGER) AS duration_minutes,
       (INTERVAL_START_GMT IS NULL OR s IS NOT NULL) AND (INTERVAL_END_GMT IS NULL OR e IS NOT NULL) AS ok
FROM (SELECT *, {inst('INTERVAL_START_GMT')} AS s, {inst('INTERVAL_END_GMT')} AS e
      FROM ({_all_rows('payload_id, record_pos, INTERVAL_START_GMT, INTERVAL_END_GMT')}))
"""

FLOOR_HOUR_SQL = f"""
SELECT payload_id, record_pos, e AS end_utc, date_trunc('hour', e) AS hour_utc
FROM (SELECT payload_id, record_pos, {inst('INTERVAL_END_GMT')} AS e FROM trans_rows) WHERE e IS NOT NULL
"""

DROP_TIME_ZONE_SQL = f"""
SELECT payload_id, record_pos, e AS wall_utc
FROM (SELECT payload_id, record_pos, {inst('INTERVAL_END_GMT')} AS e FROM gen_rows) WHERE e IS NOT NULL
"""

INTERVAL_ALIGNMENT_SQL = f"""
SELECT table_name, payload_id, record_pos, minutes, aligned FROM (
  SELECT table_name, payload_id, record_pos, CAST(trunc(epoch_us(e - s) / 60e6) AS INTEGER) AS minutes,
         epoch_us(e) % (step * 60000000) = 0 AS aligned, epoch_us(e - s) AS d, step
  FROM (SELECT *, {inst('INTERVAL_START_GMT')} AS s, {inst('INTERVAL_END_GMT')} AS e,
               CAST(CASE table_name WHEN 'trans_rows' THEN 5 ELSE 60 END AS BIGINT) AS step
        FROM ({_all_rows('payload_id, record_pos, INTERVAL_START_GMT, INTERVAL_END_GMT')}))
  WHERE s IS NOT NULL AND e IS NOT NULL)
WHERE d <> step * 60000000 OR NOT aligned
"""

VALIDATE_STAGED_ROWS_SQL = f"""
SELECT table_name, payload_id, record_pos, reason FROM (
  SELECT table_name, payload_id, record_pos,
    CASE WHEN INTERVAL_END_GMT IS NULL THEN 'null_time'
         WHEN {inst('INTERVAL_END_GMT')} IS NULL THEN 'bad_time'
         WHEN NOT {is_missing('VALUE')} AND NOT {is_number('VALUE')} THEN 'bad_value'
         WHEN {is_missing('VALUE')} THEN 'missing_value'
         WHEN INTERVAL_NUM IS NULL OR NOT regexp_matches(INTERVAL_NUM, '^[0-9]+$')
              OR TRY_CAST(INTERVAL_NUM AS INTEGER) NOT BETWEEN 1 AND 300 THEN 'bad_interval_num' END AS reason
  FROM ({_all_rows('payload_id, record_pos, INTERVAL_END_GMT, VALUE, INTERVAL_NUM')}))
WHERE reason IS NOT NULL
"""

STREAM_VALIDATE_ROWS_SQL = VALIDATE_STAGED_ROWS_SQL.replace(
    _all_rows('payload_id, record_pos, INTERVAL_END_GMT, VALUE, INTERVAL_NUM'),
    "SELECT 'trans_rows' AS table_name, payload_id, record_pos, INTERVAL_END_GMT, VALUE, INTERVAL_NUM FROM trans_rows")

SERIES_CATALOG_SQL = f"""
SELECT table_name, RESOURCE_NAME, TRADING_HUB, RENEWABLE_TYPE, DATA_ITEM, MARKET_RUN_ID, count(*) AS rows,
       count(DISTINCT INTERVAL_END_GMT) AS distinct_intervals, min({inst('INTERVAL_END_GMT')}) AS first_end,
       max({inst('INTERVAL_END_GMT')}) AS last_end,
       count(CASE WHEN {status('VALUE')} = 'missing' THEN 1 END) AS null_values,
       count(CASE WHEN {status('VALUE')} = 'malformed' THEN 1 END) AS bad_values
FROM (SELECT 'load_rows' AS table_name, RESOURCE_NAME, NULL AS TRADING_HUB, NULL AS RENEWABLE_TYPE, DATA_ITEM,
             MARKET_RUN_ID, INTERVAL_END_GMT, VALUE FROM load_rows
      UNION ALL SELECT 'gen_rows', NULL, TRADING_HUB, RENEWABLE_TYPE, DATA_ITEM, MARKET_RUN_ID, INTERVAL_END_GMT, VALUE
      FROM gen_rows
      UNION ALL SELECT 'trans_rows', RESOURCE_NAME, NULL, NULL, DATA_ITEM, MARKET_RUN_ID, INTERVAL_END_GMT, VALUE
      FROM trans_rows)
GROUP BY ALL
"""

UPSERT_LATEST_SQL = f"""
SELECT {_KEY}, INTERVAL_START_GMT, VALUE, payload_id, record_pos, fetched_at, versions FROM (
  SELECT *, count(DISTINCT (payload_id, record_pos)) OVER (PARTITION BY {_KEY}) AS versions
  FROM trans_rows
  WHERE RESOURCE_NAME IS NOT NULL AND DATA_ITEM IS NOT NULL AND MARKET_RUN_ID IS NOT NULL
    AND INTERVAL_END_GMT IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY {_KEY} ORDER BY fetched_at DESC, payload_id DESC, record_pos DESC) = 1)
"""

DEDUPE_SQL = "SELECT DISTINCT * FROM trans_rows"
WRITE_RAW_TABLE_SQL = "SELECT * FROM trans_rows"
READ_RAW_TABLE_SQL = "SELECT * FROM gen_rows"

WRITE_PARTITIONED_RAW_SQL = "SELECT OPR_DATE, count(*) AS rows FROM trans_rows GROUP BY 1"

PAYLOAD_STATUS_SQL = """
SELECT feed, startdatetime, enddatetime, count(*) AS attempts,
       count(CASE WHEN status = 200 AND content IS NOT NULL AND octet_length(content) > 0 THEN 1 END) AS ok,
       count(CASE WHEN status = 404 THEN 1 END) AS n404, count(CASE WHEN status = 429 THEN 1 END) AS n429,
       count(CASE WHEN status = 500 THEN 1 END) AS n500,
       arg_max(status, (fetched_at, payload_id)) AS last_status,
       count(CASE WHEN status = 200 AND content IS NOT NULL AND octet_length(content) > 0 THEN 1 END) > 0 AS has_data
FROM payloads GROUP BY 1, 2, 3
"""

INTERCHANGE_RECONCILIATION_SQL = f"""
WITH cur AS (
  SELECT RESOURCE_NAME, DATA_ITEM, {inst('INTERVAL_END_GMT')} AS t, {num_lenient('VALUE')} AS v
  FROM trans_rows WHERE DATA_ITEM IN ('ISO_TOT_IMP_MW', 'ISO_TOT_EXP_MW') AND RESOURCE_NAME IS NOT NULL
    AND MARKET_RUN_ID IS NOT NULL AND INTERVAL_END_GMT IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY {_KEY} ORDER BY fetched_at DESC, payload_id DESC, record_pos DESC) = 1)
SELECT DATA_ITEM, t AS INTERVAL_END_GMT, max(CASE WHEN RESOURCE_NAME = 'Caiso_Totals' THEN v END) AS total,
       sum(CASE WHEN RESOURCE_NAME <> 'Caiso_Totals' THEN v END) AS ties_sum,
       count(CASE WHEN RESOURCE_NAME <> 'Caiso_Totals' THEN 1 END) AS ties,
       max(CASE WHEN RESOURCE_NAME = 'Caiso_Totals' THEN v END) - sum(CASE WHEN RESOURCE_NAME <> 'Caiso_Totals' THEN v END) AS diff
FROM cur WHERE t IS NOT NULL GROUP BY 1, 2
"""

MISSING_INTERVALS_SQL = f"""
WITH p AS (SELECT DISTINCT series, {inst('INTERVAL_END_GMT')} AS t FROM ({NAMED_ROWS_SQL})),
s AS (SELECT series, min(t) AS lo, max(t) AS hi,
             CASE WHEN series IN ('IMP_HOURLY_AVG', 'EXP_HOURLY_AVG') THEN INTERVAL 5 MINUTE ELSE INTERVAL 1 HOUR END AS st
      FROM p WHERE t IS NOT NULL GROUP BY series),
e AS (SELECT series, unnest(generate_series(lo, hi, st)) AS t FROM s)
SELECT e.series, e.t AS missing_end FROM e ANTI JOIN p ON e.series = p.series AND e.t = p.t
"""

OPR_DATE_CONSISTENCY_SQL = f"""
SELECT table_name, payload_id, record_pos, OPR_DATE, INTERVAL_NUM, ed AS expected_opr_date, en AS expected_interval_num
FROM (SELECT *, CAST({pacific('s')} AS DATE) AS ed,
             CAST(floor(date_diff('minute', timezone('UTC', timezone('America/Los_Angeles',
                  CAST(CAST({pacific('s')} AS DATE) AS TIMESTAMP))), s) / 60) + 1 AS INTEGER) AS en
      FROM (SELECT *, {inst('INTERVAL_START_GMT')} AS s
            FROM (SELECT 'load_rows' AS table_name, payload_id, record_pos, OPR_DATE, INTERVAL_NUM, INTERVAL_START_GMT
                  FROM load_rows UNION ALL
                  SELECT 'gen_rows', payload_id, record_pos, OPR_DATE, INTERVAL_NUM, INTERVAL_START_GMT FROM gen_rows))
      WHERE s IS NOT NULL AND OPR_DATE IS NOT NULL AND INTERVAL_NUM IS NOT NULL)
WHERE OPR_DATE <> strftime(ed, '%Y-%m-%d') OR INTERVAL_NUM <> CAST(en AS VARCHAR)
"""

GRID_SERIES_COMPLETENESS_SQL = f"""
SELECT series, CAST(t AS DATE) AS day, count(DISTINCT t) AS delivered,
       CAST(CASE WHEN series IN ('IMP_HOURLY_AVG', 'EXP_HOURLY_AVG') THEN 288 ELSE 24 END AS BIGINT) AS expected,
       CASE WHEN series IN ('IMP_HOURLY_AVG', 'EXP_HOURLY_AVG') THEN 288 ELSE 24 END - count(DISTINCT t) AS missing,
       count(DISTINCT t) >= CASE WHEN series IN ('IMP_HOURLY_AVG', 'EXP_HOURLY_AVG') THEN 288 ELSE 24 END AS complete
FROM (SELECT series, {inst('INTERVAL_END_GMT')} AS t FROM ({NAMED_ROWS_SQL})) WHERE t IS NOT NULL GROUP BY 1, 2
"""

_ORDER_LATEST = "ORDER BY fetched_at DESC, payload_id DESC, record_pos DESC"

HOURLY_GRID_CURRENT_SQL = f"""
WITH load AS (
  SELECT t, arg_max(struct_pack(v := {num('VALUE')}), (fetched_at, payload_id, record_pos)).v AS LOAD
  FROM (SELECT *, {inst('INTERVAL_END_GMT')} AS t FROM load_rows WHERE RESOURCE_NAME = 'CA ISO-TAC')
  WHERE t IS NOT NULL GROUP BY t),
gen AS (
  SELECT t, upper(RENEWABLE_TYPE) || '_' || TRADING_HUB AS series,
         arg_max(struct_pack(v := {num('VALUE')}), (fetched_at, payload_id, record_pos)).v AS v
  FROM (SELECT *, {inst('INTERVAL_END_GMT')} AS t FROM gen_rows
        WHERE TRADING_HUB IN ('NP15', 'SP15', 'ZP26') AND RENEWABLE_TYPE IN ('Solar', 'Wind'))
  WHERE t IS NOT NULL GROUP BY 1, 2),
gw AS (SELECT t, max(CASE WHEN series = 'WIND_SP15' THEN v END) AS WIND_SP15,
              max(CASE WHEN series = 'WIND_NP15' THEN v END) AS WIND_NP15,
              max(CASE WHEN series = 'WIND_ZP26' THEN v END) AS WIND_ZP26,
              max(CASE WHEN series = 'SOLAR_SP15' THEN v END) AS SOLAR_SP15,
              max(CASE WHEN series = 'SOLAR_NP15' THEN v END) AS SOLAR_NP15,
              max(CASE WHEN series = 'SOLAR_ZP26' THEN v END) AS SOLAR_ZP26 FROM gen GROUP BY t),
tr AS (
  SELECT date_trunc('hour', {inst('INTERVAL_END_GMT')}) AS t, DATA_ITEM, {num('VALUE')} AS v
  FROM trans_rows WHERE DATA_ITEM IN ('ISO_TOT_IMP_MW', 'ISO_TOT_EXP_MW') AND RESOURCE_NAME = 'Caiso_Totals'
    AND {inst('INTERVAL_END_GMT')} IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY RESOURCE_NAME, DATA_ITEM, INTERVAL_END_GMT {_ORDER_LATEST}) = 1),
ie AS (SELECT t, avg(CASE WHEN DATA_ITEM = 'ISO_TOT_IMP_MW' THEN v END) AS IMP_HOURLY_AVG,
              avg(CASE WHEN DATA_ITEM = 'ISO_TOT_EXP_MW' THEN v END) AS EXP_HOURLY_AVG FROM tr GROUP BY t),
hours AS (SELECT t FROM load UNION SELECT t FROM gw UNION SELECT t FROM ie)
SELECT h.t AS INTERVAL_END_GMT, IMP_HOURLY_AVG, WIND_SP15, WIND_NP15, WIND_ZP26, SOLAR_SP15, SOLAR_NP15, SOLAR_ZP26,
       EXP_HOURLY_AVG, LOAD, {pacific('h.t')} AS INTERVAL_END_PST
FROM hours h LEFT JOIN load USING (t) LEFT JOIN gw USING (t) LEFT JOIN ie USING (t)
"""

WIDEN_GENERATION_SQL = f"""
WITH gen AS (
  SELECT t, upper(RENEWABLE_TYPE) || '_' || TRADING_HUB AS series,
         arg_max(struct_pack(v := {num('VALUE')}), (fetched_at, payload_id, record_pos)).v AS v
  FROM (SELECT *, {inst('INTERVAL_END_GMT')} AS t FROM gen_rows
        WHERE TRADING_HUB IN ('NP15', 'SP15', 'ZP26') AND RENEWABLE_TYPE IN ('Solar', 'Wind'))
  WHERE t IS NOT NULL GROUP BY 1, 2)
SELECT t AS INTERVAL_END_GMT, max(CASE WHEN series = 'WIND_SP15' THEN v END) AS WIND_SP15,
       max(CASE WHEN series = 'WIND_NP15' THEN v END) AS WIND_NP15, max(CASE WHEN series = 'WIND_ZP26' THEN v END) AS WIND_ZP26,
       max(CASE WHEN series = 'SOLAR_SP15' THEN v END) AS SOLAR_SP15,
       max(CASE WHEN series = 'SOLAR_NP15' THEN v END) AS SOLAR_NP15,
       max(CASE WHEN series = 'SOLAR_ZP26' THEN v END) AS SOLAR_ZP26
FROM gen GROUP BY t
"""

HOURLY_GRID_FILLED_SQL = f"""
WITH g AS ({HOURLY_GRID_CURRENT_SQL}),
cal AS (SELECT unnest(generate_series(min(INTERVAL_END_GMT), max(INTERVAL_END_GMT), INTERVAL 1 HOUR)) AS t FROM g)
SELECT cal.t AS INTERVAL_END_GMT, IMP_HOURLY_AVG, WIND_SP15, WIND_NP15, WIND_ZP26, SOLAR_SP15, SOLAR_NP15, SOLAR_ZP26,
       EXP_HOURLY_AVG, LOAD, {pacific('cal.t')} AS INTERVAL_END_PST, g.INTERVAL_END_GMT IS NULL AS is_gap
FROM cal LEFT JOIN g ON g.INTERVAL_END_GMT = cal.t
"""

_DAY_HOURS = ("CAST(date_diff('hour', timezone('UTC', timezone('America/Los_Angeles', CAST(opr_day AS TIMESTAMP))), "
              "timezone('UTC', timezone('America/Los_Angeles', CAST(opr_day + 1 AS TIMESTAMP)))) AS INTEGER)")


def _sum_present(*cols: str) -> str:
    counts = " + ".join(f"count({c})" for c in cols)
    sums = " + ".join(f"coalesce(sum({c}), 0)" for c in cols)
    return f"CASE WHEN {counts} > 0 THEN {sums} END"


HOURLY_GRID_LOCAL_DAY_SQL = f"""
WITH g AS ({HOURLY_GRID_CURRENT_SQL}),
d AS (SELECT CAST({pacific("INTERVAL_END_GMT - INTERVAL 1 SECOND")} AS DATE) AS opr_day, *
      FROM g WHERE INTERVAL_END_GMT IS NOT NULL)
SELECT opr_day, count(*) AS hours, {_DAY_HOURS} AS expected_hours, count(*) = {_DAY_HOURS} AS complete,
       sum(LOAD) AS load_mwh, {_sum_present("SOLAR_SP15", "SOLAR_NP15", "SOLAR_ZP26")} AS solar_mwh,
       {_sum_present("WIND_SP15", "WIND_NP15", "WIND_ZP26")} AS wind_mwh,
       sum(IMP_HOURLY_AVG) AS import_mwh, sum(EXP_HOURLY_AVG) AS export_mwh
FROM d GROUP BY opr_day
"""

_WINDOWS = """
WITH r AS (
  SELECT range_id, feed,
         CASE WHEN regexp_matches(start_date, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN TRY_CAST(strptime(start_date, '%Y-%m-%d') AS DATE) END AS s,
         CASE WHEN regexp_matches(end_date, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN TRY_CAST(strptime(end_date, '%Y-%m-%d') AS DATE) END AS e,
         coalesce(window_size, 20) AS n
  FROM fetch_ranges),
w AS (
  SELECT range_id, feed, CAST(k AS INTEGER) AS window_no, s + CAST(k * n AS INTEGER) AS ws,
         least(s + CAST(k * n + n - 1 AS INTEGER), e) AS we
  FROM (SELECT *, unnest(range(0, CAST(floor(date_diff('day', s, e) / n) + 1 AS BIGINT))) AS k
        FROM r WHERE s IS NOT NULL AND e IS NOT NULL AND n > 0 AND e >= s))
"""

SPLIT_DATE_RANGES_SQL = _WINDOWS + """
SELECT range_id, window_no, ws AS window_start, we AS window_end,
       strftime(ws, '%Y%m%d') || 'T00:00-0000' AS window_start_text, strftime(we, '%Y%m%d') || 'T23:59-0000' AS window_end_text
FROM w
"""

REPORT_REQUESTS_SQL = _WINDOWS + """
SELECT w.range_id, w.window_no, f.feed, f.queryname, f.market_run_id,
       strftime(ws, '%Y%m%d') || 'T00:00-0000' AS startdatetime, strftime(we, '%Y%m%d') || 'T23:59-0000' AS enddatetime,
       '1' AS version
FROM w JOIN feeds f ON w.feed IS NULL OR w.feed = f.feed
"""

DEFAULT_RUN_REQUESTS_SQL = """
SELECT window_no, feed, queryname, market_run_id, startdatetime, enddatetime, '1' AS version
FROM (VALUES (0, '20190101T00:00-0000', '20190120T23:59-0000'), (1, '20190121T00:00-0000', '20190209T23:59-0000'),
             (2, '20190210T00:00-0000', '20190301T23:59-0000'), (3, '20190302T00:00-0000', '20190302T23:59-0000'))
     AS w(window_no, startdatetime, enddatetime), feeds
"""

_LANDED = """
landed AS (SELECT DISTINCT queryname, market_run_id, startdatetime, enddatetime, version FROM payloads
           WHERE status = 200 AND content IS NOT NULL AND octet_length(content) > 0)
"""

PENDING_REQUESTS_SQL = f"""
WITH req AS ({REPORT_REQUESTS_SQL}),
{_LANDED},
wanted AS (SELECT DISTINCT queryname, market_run_id, startdatetime, enddatetime, version FROM req),
fails AS (SELECT queryname, market_run_id, startdatetime, enddatetime, version, count(*) AS n, max(fetched_at) AS last_at
          FROM payloads WHERE status <> 200 GROUP BY ALL)
SELECT w.*, coalesce(f.n, 0) AS failed_attempts, f.last_at AS last_attempt_at
FROM (SELECT * FROM wanted EXCEPT SELECT * FROM landed) w
LEFT JOIN fails f USING (queryname, market_run_id, startdatetime, enddatetime, version)
"""

RANGE_COVERAGE_SQL = f"""
WITH req AS ({REPORT_REQUESTS_SQL}),
{_LANDED}
SELECT range_id, feed, count(*) AS windows, count(l.queryname) AS landed, count(*) - count(l.queryname) AS missing,
       count(*) = count(l.queryname) AS complete
FROM req LEFT JOIN landed l USING (queryname, market_run_id, startdatetime, enddatetime, version)
GROUP BY 1, 2
"""

PEAK_LOAD_DAYS_SQL = f"""
WITH cur AS ({CURRENT_SQL}),
d AS (SELECT CAST({pacific("t - INTERVAL 1 SECOND")} AS DATE) AS day, max(value) AS peak_mw,
             arg_min(t, (-value, t)) AS peak_end, min(value) AS min_mw
      FROM cur WHERE series = 'LOAD' AND value IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY peak_mw DESC, day) AS INTEGER) AS rank, day, peak_mw, peak_end, min_mw
FROM d ORDER BY peak_mw DESC, day LIMIT 10
"""

OUTAGE_RUNS_SQL = f"""
WITH m AS ({MISSING_INTERVALS_SQL}),
s AS (SELECT *, CASE WHEN series IN ('IMP_HOURLY_AVG', 'EXP_HOURLY_AVG') THEN 5 ELSE 60 END AS step FROM m),
g AS (SELECT *, epoch(missing_end) / 60 / step - row_number() OVER (PARTITION BY series ORDER BY missing_end) AS grp FROM s)
SELECT series, min(missing_end) AS gap_start, max(missing_end) AS gap_end, count(*) AS missing_count,
       CAST(date_diff('minute', min(missing_end), max(missing_end)) + any_value(step) AS BIGINT) AS duration_minutes
FROM g GROUP BY series, grp
"""

APPROX_TOP_RESOURCES_SQL = """
SELECT RESOURCE_NAME, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share
FROM trans_rows GROUP BY 1 QUALIFY share >= 0.01
"""

FLAG_OUTLIER_VALUES_SQL = f"""
WITH cur AS (
  SELECT {_KEY}, {num_lenient('VALUE')} AS value FROM trans_rows WHERE INTERVAL_END_GMT IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY {_KEY} {_ORDER_LATEST}) = 1),
v AS (SELECT * FROM cur WHERE value IS NOT NULL),
m AS (SELECT RESOURCE_NAME, DATA_ITEM, MARKET_RUN_ID, median(value) AS median FROM v GROUP BY ALL),
d AS (SELECT v.*, m.median, abs(v.value - m.median) AS dev FROM v JOIN m
      ON v.RESOURCE_NAME IS NOT DISTINCT FROM m.RESOURCE_NAME AND v.DATA_ITEM IS NOT DISTINCT FROM m.DATA_ITEM
     AND v.MARKET_RUN_ID IS NOT DISTINCT FROM m.MARKET_RUN_ID),
a AS (SELECT RESOURCE_NAME, DATA_ITEM, MARKET_RUN_ID, median(dev) AS mad FROM d GROUP BY ALL)
SELECT d.RESOURCE_NAME, d.DATA_ITEM, d.MARKET_RUN_ID, d.INTERVAL_END_GMT, value, median, mad, dev / mad AS score
FROM d JOIN a ON d.RESOURCE_NAME IS NOT DISTINCT FROM a.RESOURCE_NAME AND d.DATA_ITEM IS NOT DISTINCT FROM a.DATA_ITEM
     AND d.MARKET_RUN_ID IS NOT DISTINCT FROM a.MARKET_RUN_ID
WHERE mad > 0 AND dev > 10 * mad
"""


STALE_SERIES_SQL = f"""
SELECT source_table, series, latest_end, max(latest_end) OVER (PARTITION BY source_table) AS table_latest_end,
       epoch_us(max(latest_end) OVER (PARTITION BY source_table) - latest_end) / 3600e6 AS lag_hours, rows
FROM (SELECT CASE WHEN series = 'LOAD' THEN 'load_rows'
                  WHEN series IN ('IMP_HOURLY_AVG', 'EXP_HOURLY_AVG') THEN 'trans_rows' ELSE 'gen_rows' END AS source_table,
             series, max(t) AS latest_end, count(*) AS rows
      FROM (SELECT series, {inst('INTERVAL_END_GMT')} AS t FROM ({NAMED_ROWS_SQL})) WHERE t IS NOT NULL GROUP BY 1, 2)
"""
