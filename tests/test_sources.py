"""Topic parsing and encoding, drop-zone validation, CSV round trip and sampling."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from tests.conftest import as_multiset
from tests.rows import txns
from txnrisk.operators.sampling import sample_rows
from txnrisk.plans.inputs import canonical, read_input
from txnrisk.schemas import TRANSACTION_COLUMNS
from txnrisk.sources.history import read_clean_csv, write_clean_csv
from txnrisk.sources.topic import encode_events, parse_transactions


def messages(spark, *values):
    return spark.createDataFrame([(None if v is None else v.encode(),) for v in values], "value binary")


def test_parse_keeps_every_record_and_nulls_what_does_not_fit(spark):
    # made-up messages for the test; some are deliberately empty, cut off or not objects
    values = [
        '{"transaction_id": "a", "cc_num": 4000123412341234, "zip": 958, "amt": "45.10", "is_fraud": 1, "channel": "web"}',
        '{"transaction_id": "b", "amt": NaN, "city_pop": 12}',
        '{"transaction_id": "c", "amt": 1.5',
        "",
        None,
        "[1, 2]",
    ]
    out = parse_transactions(messages(spark, *values)).collect()
    assert len(out) == 6
    a, b = out[0], out[1]
    assert (a["cc_num"], a["zip"], a["amt"], a["is_fraud"]) == ("4000123412341234", "958", None, 1)
    assert (b["amt"], b["city_pop"]) == (None, 12)
    for r in out[2:]:
        assert all(r[c] is None for c in TRANSACTION_COLUMNS)


def test_numbers_in_text_fields_keep_their_digits(spark):
    # made-up messages for the test; the second holds text that looks like a field, the third is not valid JSON
    values = [
        '{"zip": 1.50, "cc_num" : -2.0E+3, "amt": 2.50, "other": {"zip": 3.0}}',
        r'{"street": "say \"zip\": 1.50, ok", "zip": "2.0"}',
        '{"zip": 1.5.0}',
    ]
    found = [(r["zip"], r["cc_num"], r["street"], r["amt"]) for r in parse_transactions(messages(spark, *values)).collect()]
    assert found == [("1.50", "-2.0E+3", None, 2.5), ("2.0", None, 'say "zip": 1.50, ok', None), (None,) * 4]


def test_encode_round_trips_canonical_rows(spark):
    rows = txns(spark, {"amt": None, "street": "1 Main\nApt 2", "zip": "00501"}, {"cc_num": None}).drop("batch_id")
    encoded = encode_events(rows).collect()
    assert encoded[1]["key"] == b"nan"
    decoded = json.loads(encoded[0]["value"].decode())
    assert list(decoded) == TRANSACTION_COLUMNS and decoded["amt"] is None and decoded["zip"] == "00501"
    back = parse_transactions(encode_events(rows))
    assert as_multiset(back.collect()) == as_multiset(rows.collect())


@pytest.mark.parametrize("n", [0, 1, 700, 8000])
def test_samples_hold_the_rows_that_a_full_sort_puts_first(spark, sf001, n):
    history = read_input(spark, sf001, "txn_history")
    expected = history.orderBy(F.xxhash64(F.lit(3), "row_index"), "row_index").limit(n)
    assert as_multiset(sample_rows(history, n, 3, "row_index").collect()) == as_multiset(expected.collect())


def test_clean_csv_round_trip(spark, sf001, tmp_path):
    bronze = canonical(spark, sf001)
    write_clean_csv(bronze, str(tmp_path / "csv"))
    back = read_clean_csv(spark, str(tmp_path / "csv"))
    assert back.columns == TRANSACTION_COLUMNS
    assert as_multiset(back.collect()) == as_multiset(bronze.collect())


def files(spark, *pairs):
    return spark.createDataFrame(list(pairs), "file_path string, content string")


def test_topic_parse_counts_match_records(spark, sf001):
    records = read_input(spark, sf001, "txn_topic")
    parsed = parse_transactions(records)
    assert parsed.count() == records.count()
    assert parsed.filter(F.col("transaction_id").isNull()).count() > 0


def test_merchant_topic_values_parse_as_arrays_or_objects(spark):
    from txnrisk.sources.topic import parse_merchant_updates

    one = '{"merchant": "A", "risk_score": 5, "is_blacklisted": true, "last_flagged_date": null, ' \
          '"compliance_status": "clear", "last_updated": "2025-01-01T00:00:00"}'
    # made-up merchant messages; two are deliberately malformed
    values = [f"[{one}, {one.replace('A', 'B')}]", one, "not json", "[]", '[{"merchant": "C"']
    out = parse_merchant_updates(messages(spark, *values)).collect()
    merchants = [r["merchant"] for r in out]
    assert merchants.count("A") == 2 and merchants.count("B") == 1
    assert sum(1 for r in out if r["merchant"] is None) == 2
    assert len(out) == 5


def test_layers_are_created_once_and_kept(spark, tmp_path):
    from txnrisk.sources.tables import Lake, create_layers, write_table

    lake = Lake(str(tmp_path / "lake"))
    create_layers(spark, lake)
    rows = txns(spark, {}).drop("batch_id")
    write_table(rows, lake.bronze_transactions)
    create_layers(spark, lake)
    assert spark.table("bronze.transactions").count() == 1
    assert spark.table("silver.transactions_enriched").columns[-1] == "batch_id"
