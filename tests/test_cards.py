"""Card histories: hot cards, borders between slices, and rows that lack what a signal needs. All rows are made up."""

from __future__ import annotations

import math
from random import Random

import pytest

from txnrisk.operators import cards

RAW = ("row_index long, cc_num string, unix_time long, amt double, merch_lat double, merch_long double, "
       "zip string, gender string, state string, city string, job string, dob string")


def rows(spark, *values: dict):
    base = dict.fromkeys(c.split()[0] for c in RAW.split(", "))
    return spark.createDataFrame([tuple({**base, "row_index": i, **v}.values()) for i, v in enumerate(values)], RAW)


@pytest.mark.parametrize("slice_seconds", [7, 100, cards.DAY])
def test_rolling_signals_of_a_hot_card_equal_a_search(spark, slice_seconds):
    pick = Random(slice_seconds)
    txns = [{"cc_num": pick.choice(["hot"] * 6 + ["a", "b", None]), "unix_time": pick.choice([None, *range(300)] * 2),
             "amt": pick.choice([1.1, 2.25, 0.1, -3.0, None, math.nan, math.inf, 1e7])} for _ in range(500)]
    got = cards.rolling_card_signals(rows(spark, *txns), 10, 40, slice_seconds).collect()
    assert len(got) == len(txns)
    for r in got:
        own = txns[r["row_index"]]
        if own["cc_num"] is None or own["unix_time"] is None:
            assert tuple(r)[1:] == (None, None, None)
            continue
        ages = [(own["unix_time"] - t["unix_time"], t["amt"]) for t in txns if t["cc_num"] == own["cc_num"] and t["unix_time"] is not None]
        usable = [(age, a) for age, a in ages if a is not None and math.isfinite(a)]
        recent, usual = [a for age, a in usable if 0 <= age < 10], [a for age, a in usable if 10 <= age < 40]
        assert r["txns_last_hour"] == sum(0 <= age < 10 for age, _ in ages)
        assert r["amount_last_hour"] == (pytest.approx(sum(recent), abs=0.0051) if recent else None)
        assert r["usual_amount"] == (pytest.approx(sum(usual) / len(usual)) if usual else None)


def test_travel_is_judged_against_the_row_before(spark):
    berlin, paris = {"merch_lat": 52.52, "merch_long": 13.405}, {"merch_lat": 48.8566, "merch_long": 2.3522}
    txns = rows(spark, {"cc_num": "1", "unix_time": cards.DAY - 600, **berlin},
                {"cc_num": "1", "unix_time": cards.DAY - 300, "merch_lat": 95.0, "merch_long": 0.0},  # not on earth
                {"cc_num": "1", "unix_time": cards.DAY + 600, **paris}, {"cc_num": "1", "unix_time": cards.DAY + 600, **paris},
                {"cc_num": "1", "unix_time": 2 * cards.DAY, **berlin}, {"cc_num": "2", "unix_time": 2 * cards.DAY, **paris},
                {"cc_num": None, "unix_time": cards.DAY, **berlin}, {"cc_num": "1", "unix_time": 2 * cards.DAY, **paris})
    got = sorted(cards.impossible_travel(txns).collect())
    assert [(r["row_index"], r["previous_row_index"], r["seconds_between"]) for r in got] == [(2, 0, 1200), (7, 4, 0)]
    assert got[0]["distance_km"] == pytest.approx(878, abs=1)


@pytest.mark.parametrize("slice_seconds", [5, cards.DAY])
def test_versions_of_a_holder_who_moves_and_returns(spark, slice_seconds):
    moves = [(1, "A", "F", "CA"), (2, "A", None, None), (8, "A", "F", "NV"), (9, "B", None, "NV"), (9, "B", "M", None), (20, "A", None, None)]
    txns = rows(spark, *({"cc_num": "1", "unix_time": t, "zip": z, "gender": g, "state": s, "dob": "1990-01-01"} for t, z, g, s in moves),
                {"cc_num": "1", "unix_time": 10, "zip": None}, {"cc_num": "2", "unix_time": 3, "zip": "A"})
    got = cards.customer_versions(txns, "2025-02-01", slice_seconds).orderBy("txn_count", "version").collect()
    seconds = lambda t: t and int((t - got[0]["valid_from"]).total_seconds()) + 3
    assert [(r["version"], r["zip"], r["gender"], r["state"], seconds(r["valid_from"]), seconds(r["valid_to"]), r["is_current"], r["txn_count"], r["age_group"])
            for r in got] == [(1, "A", None, None, 3, None, True, 1, "65+"), (3, "A", None, None, 20, None, True, 1, "26-35"),
                              (2, "B", "M", "NV", 9, 20, False, 2, "26-35"), (1, "A", "F", "NV", 1, 9, False, 3, "26-35")]
