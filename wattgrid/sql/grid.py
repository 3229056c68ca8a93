"""Reference SQL for the hourly grid and its parts."""

from wattgrid.sql.fragments import inst, num, pacific

_GEN_KEYS = ("DATA_ITEM", "INTERVAL_END_GMT", "INTERVAL_NUM", "INTERVAL_START_GMT", "OPR_DATE", "RENEWABLE_TYPE")


def _hub_fold(kind: str, prefix: str) -> str:
    """Full outer fold NP15, SP15, ZP26 on the six text keys, null keys matching."""
    def sl(h):
        return (f"(SELECT {', '.join(_GEN_KEYS)}, {num('VALUE')} AS {prefix}_{h} FROM gen_rows "
                f"WHERE TRADING_HUB = '{h}' AND RENEWABLE_TYPE = '{kind}')")
    on = lambda a, b: " AND ".join(f"{a}.{k} IS NOT DISTINCT FROM {b}.{k}" for k in _GEN_KEYS)
    ab_keys = ", ".join(f"coalesce(a.{k}, b.{k}) AS {k}" for k in _GEN_KEYS)
    abc_keys = ", ".join(f"coalesce(ab.{k}, c.{k}) AS {k}" for k in _GEN_KEYS)
    ab = (f"(SELECT {ab_keys}, a.{prefix}_NP15, b.{prefix}_SP15 FROM {sl('NP15')} a "
          f"FULL JOIN {sl('SP15')} b ON {on('a', 'b')})")
    return (f"SELECT {abc_keys}, ab.{prefix}_NP15, ab.{prefix}_SP15, c.{prefix}_ZP26 FROM {ab} ab "
            f"FULL JOIN {sl('ZP26')} c ON {on('ab', 'c')}")


def _hourly(item: str, name: str, items: tuple[str, ...]) -> str:
    in_list = ", ".join(f"'{i}'" for i in items)
    return (f"SELECT date_trunc('hour', {inst('INTERVAL_END_GMT')}) AS t, avg({num('VALUE')}) AS {name} "
            f"FROM trans_rows WHERE DATA_ITEM IN ({in_list}) AND RESOURCE_NAME = 'Caiso_Totals' "
            f"AND DATA_ITEM = '{item}' AND INTERVAL_END_GMT IS NOT NULL GROUP BY 1")


def hourly_grid_sql(items=("ISO_TOT_IMP_MW", "ISO_TOT_EXP_MW")) -> str:
    return f"""
WITH imp AS ({_hourly('ISO_TOT_IMP_MW', 'IMP_HOURLY_AVG', items)}),
     exp AS ({_hourly('ISO_TOT_EXP_MW', 'EXP_HOURLY_AVG', items)}),
     wind AS (SELECT {inst('INTERVAL_END_GMT')} AS t, WIND_SP15, WIND_NP15, WIND_ZP26 FROM ({_hub_fold('Wind', 'WIND')})),
     solar AS (SELECT {inst('INTERVAL_END_GMT')} AS t, SOLAR_SP15, SOLAR_NP15, SOLAR_ZP26 FROM ({_hub_fold('Solar', 'SOLAR')})),
     load AS (SELECT {inst('INTERVAL_END_GMT')} AS t, {num('VALUE')} AS LOAD FROM load_rows WHERE RESOURCE_NAME = 'CA ISO-TAC'),
     m1 AS (SELECT coalesce(imp.t, wind.t) AS t, IMP_HOURLY_AVG, WIND_SP15, WIND_NP15, WIND_ZP26
            FROM imp FULL JOIN wind ON imp.t IS NOT DISTINCT FROM wind.t),
     m2 AS (SELECT coalesce(m1.t, solar.t) AS t, m1.* EXCLUDE (t), SOLAR_SP15, SOLAR_NP15, SOLAR_ZP26
            FROM m1 FULL JOIN solar ON m1.t IS NOT DISTINCT FROM solar.t),
     m3 AS (SELECT coalesce(m2.t, exp.t) AS t, m2.* EXCLUDE (t), EXP_HOURLY_AVG
            FROM m2 FULL JOIN exp ON m2.t IS NOT DISTINCT FROM exp.t),
     m4 AS (SELECT coalesce(m3.t, load.t) AS t, m3.* EXCLUDE (t), LOAD
            FROM m3 FULL JOIN load ON m3.t IS NOT DISTINCT FROM load.t)
SELECT t AS INTERVAL_END_GMT, IMP_HOURLY_AVG, WIND_SP15, WIND_NP15, WIND_ZP26, SOLAR_SP15, SOLAR_NP15,
       SOLAR_ZP26, EXP_HOURLY_AVG, LOAD, {pacific('t')} AS INTERVAL_END_PST
FROM m4 ORDER BY t NULLS LAST
"""


HOURLY_GRID_SQL = hourly_grid_sql()
HOURLY_GRID_EXPORT_ONLY_SQL = hourly_grid_sql(("ISO_TOT_EXP_MW", "ISO_TOT_EXP_MW"))

OUTER_JOIN_SOLAR_SQL = _hub_fold("Solar", "SOLAR")

LOAD_SERIES_SQL = f"""
SELECT {inst('INTERVAL_END_GMT')} AS INTERVAL_END_GMT, {num('VALUE')} AS LOAD, payload_id, record_pos
FROM load_rows WHERE RESOURCE_NAME = 'CA ISO-TAC'
"""

INTERCHANGE_5MIN_SQL = f"""
SELECT CASE DATA_ITEM WHEN 'ISO_TOT_IMP_MW' THEN 'IMP' ELSE 'EXP' END AS direction,
       {inst('INTERVAL_END_GMT')} AS INTERVAL_END_GMT, {num('VALUE')} AS VALUE, payload_id, record_pos
FROM trans_rows WHERE DATA_ITEM IN ('ISO_TOT_IMP_MW', 'ISO_TOT_EXP_MW') AND RESOURCE_NAME = 'Caiso_Totals'
"""

HOURLY_MEAN_SQL = f"""
SELECT direction, date_trunc('hour', INTERVAL_END_GMT) AS HOUR, avg(VALUE) AS HOURLY_AVG, count(VALUE) AS n_values
FROM ({INTERCHANGE_5MIN_SQL}) WHERE INTERVAL_END_GMT IS NOT NULL GROUP BY 1, 2
"""

HOURLY_MEAN_ALIGNED_SQL = f"""
SELECT direction,
       CASE WHEN date_trunc('hour', INTERVAL_END_GMT) = INTERVAL_END_GMT THEN INTERVAL_END_GMT
            ELSE date_trunc('hour', INTERVAL_END_GMT) + INTERVAL 1 HOUR END AS HOUR_ENDING,
       avg(VALUE) AS HOURLY_AVG, count(VALUE) AS n_values
FROM ({INTERCHANGE_5MIN_SQL}) WHERE INTERVAL_END_GMT IS NOT NULL GROUP BY 1, 2
"""

ALIGN_SERIES_SQL = f"""
WITH m AS ({HOURLY_MEAN_SQL}),
     imp AS (SELECT HOUR AS t, HOURLY_AVG AS IMP_HOURLY_AVG FROM m WHERE direction = 'IMP'),
     exp AS (SELECT HOUR AS t, HOURLY_AVG AS EXP_HOURLY_AVG FROM m WHERE direction = 'EXP'),
     load AS (SELECT INTERVAL_END_GMT AS t, LOAD FROM ({LOAD_SERIES_SQL})),
     a AS (SELECT coalesce(imp.t, exp.t) AS t, IMP_HOURLY_AVG, EXP_HOURLY_AVG
           FROM imp FULL JOIN exp ON imp.t IS NOT DISTINCT FROM exp.t)
SELECT coalesce(a.t, load.t) AS INTERVAL_END_GMT, IMP_HOURLY_AVG, EXP_HOURLY_AVG, LOAD
FROM a FULL JOIN load ON a.t IS NOT DISTINCT FROM load.t
"""

LOCAL_TIME_COLUMNS_SQL = f"""
SELECT t AS INTERVAL_END_GMT, {pacific('t')} AS INTERVAL_END_PST,
       CAST(date_diff('hour', t, {pacific('t')}) AS INTEGER) AS pst_offset_hours
FROM (SELECT DISTINCT {inst('INTERVAL_END_GMT')} AS t FROM load_rows) WHERE t IS NOT NULL
"""

PROJECT_MEASURES_SQL = f"""
SELECT INTERVAL_END_GMT, {num('VALUE')} AS LOAD FROM load_rows WHERE RESOURCE_NAME = 'CA ISO-TAC'
"""

FILTER_INTERCHANGE_SQL = """
SELECT * FROM trans_rows WHERE DATA_ITEM IN ('ISO_TOT_IMP_MW', 'ISO_TOT_EXP_MW') AND RESOURCE_NAME = 'Caiso_Totals'
"""

FILTER_EQUALS_SQL = "SELECT * FROM gen_rows WHERE TRADING_HUB = 'SP15'"

NAME_SERIES_SQL = """
SELECT 'load_rows' AS source_table, payload_id, record_pos, 'LOAD' AS series, INTERVAL_END_GMT, VALUE
FROM load_rows WHERE RESOURCE_NAME = 'CA ISO-TAC'
UNION ALL
SELECT 'gen_rows', payload_id, record_pos, upper(RENEWABLE_TYPE) || '_' || TRADING_HUB, INTERVAL_END_GMT, VALUE
FROM gen_rows WHERE TRADING_HUB IN ('NP15', 'SP15', 'ZP26') AND RENEWABLE_TYPE IN ('Solar', 'Wind')
UNION ALL
SELECT 'trans_rows', payload_id, record_pos,
       CASE DATA_ITEM WHEN 'ISO_TOT_IMP_MW' THEN 'IMP_HOURLY_AVG' ELSE 'EXP_HOURLY_AVG' END, INTERVAL_END_GMT, VALUE
FROM trans_rows WHERE DATA_ITEM IN ('ISO_TOT_IMP_MW', 'ISO_TOT_EXP_MW') AND RESOURCE_NAME = 'Caiso_Totals'
"""
