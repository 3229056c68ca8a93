"""Value histories and withdrawn fetches against a replay of the rows in plain Python; all rows are made up."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from wattgrid.plans import history as H

TRANS = ("payload_id bigint, record_pos int, fetched_at timestamp_ntz, RESOURCE_NAME string, DATA_ITEM string, "
         "MARKET_RUN_ID string, INTERVAL_END_GMT string, VALUE string")
GEN = TRANS.replace("RESOURCE_NAME string", "TRADING_HUB string, RENEWABLE_TYPE string")
START = dt.datetime(2024, 1, 1)


def made_up_rows(seed, names):
    draw = random.Random(seed)
    rows = []
    for payload in range(1, 40):
        fetched = START + dt.timedelta(hours=draw.randrange(0, 240, 6))
        for pos in range(3):
            row = (payload, pos, fetched, *[draw.choice(["A", "B", None]) for _ in names], "ITEM", "RUN",
                   draw.choice(["e1", "e2", None]), draw.choice(["1", "2", "", None]))
            rows += [row] * draw.choice([1, 1, 2])
    draw.shuffle(rows)
    return rows


@pytest.fixture(scope="module")
def made_up(spark):
    trans, gen = made_up_rows(1, ["r"]), made_up_rows(2, ["h", "t"])
    keyed = [(("trans_rows", r[3], None, None, *r[4:7]), (r[2], r[0], r[1]), r[7]) for r in trans if r[6] is not None]
    keyed += [(("gen_rows", None, r[3], r[4], *r[5:8]), (r[2], r[0], r[1]), r[8]) for r in gen if r[7] is not None]
    return {"trans_rows": spark.createDataFrame(trans, TRANS), "gen_rows": spark.createDataFrame(gen, GEN)}, keyed


def latest(keyed, known=lambda fetched: True):
    found = {}
    for key, order, value in keyed:
        if known(order[0]) and (key not in found or order > found[key][0]):
            found[key] = (order, value)
    return {key: value for key, (_, value) in found.items()}


def by_key(rows, *columns):
    out = {tuple(r[c] for c in H.VALUE_KEY): tuple(r[c] for c in columns) for r in rows}
    assert len(out) == len(rows)
    return out


def test_any_past_state_can_be_restored(made_up):
    tables, keyed = made_up
    history = H.value_history(tables).cache()
    for hours in range(-3, 250, 23):
        moment = START + dt.timedelta(hours=hours)
        found = by_key(H.values_at(history, F.lit(moment.isoformat(" ")).cast("timestamp_ntz")).collect(), "VALUE")
        assert found == {k: (v,) for k, v in latest(keyed, lambda t: t <= moment).items()}


def test_stretches_meet_and_values_change(made_up):
    stretches = {}
    for r in H.value_history(made_up[0]).collect():
        stretches.setdefault(tuple(r[c] for c in H.VALUE_KEY), []).append((r["known_from"], r["known_until"], r["VALUE"]))
    for rows in stretches.values():
        rows.sort(key=lambda r: r[0])
        assert all(a[1] == b[0] and a[2] != b[2] for a, b in zip(rows, rows[1:])) and rows[-1][1] is None


def test_withdrawn_fetches_leave_what_the_rest_would_give(spark, made_up, tmp_path):
    tables, keyed = made_up
    wednesday = lambda t: t.weekday() == 2
    out = str(tmp_path / "withdrawn")
    report = by_key(H.withdraw_fetches(spark, tables, H.fetched_on_weekday(), out).collect(),
                    "withdrawn_value", "restored_value", "gone")
    before, after = latest(keyed), latest(keyed, lambda t: not wednesday(t))
    order = {k: max(o for key, o, _ in keyed if key == k) for k in before}
    assert report == {k: (before[k], after.get(k), k not in after) for k in before if wednesday(order[k][0])}
    assert by_key(spark.read.parquet(f"{out}/current").collect(), "VALUE") == {k: (v,) for k, v in after.items()}
    left = {t: spark.read.parquet(f"{out}/staged/{t}") for t in tables}
    again = {t: left[t].unionByName(spark.read.parquet(f"{out}/withdrawn/{t}")) for t in tables}
    assert by_key(H.current_values(again).collect(), "VALUE") == {k: (v,) for k, v in before.items()}
    assert H.withdraw_fetches(spark, left, H.fetched_on_weekday(), str(tmp_path / "again")).count() == 0
