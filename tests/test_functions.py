"""Column functions against plain-Python statements of the same rules, on random inputs."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from txnrisk.config import MASK_TOKEN
from txnrisk.functions.numeric import pct_half_up, ratio_half_up
from txnrisk.functions.privacy import has_clear_line, mask_lines


def python_pct(n: int, d: int):
    if d == 0:
        return None
    return float((Decimal(n) * 100 / Decimal(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def python_mask(text):
    if text is None:
        return None
    return "\n".join(MASK_TOKEN if line else line for line in text.split("\n"))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**9), st.integers(0, 10**9)), min_size=1, max_size=40))
def test_percent_rounds_half_up_from_the_exact_quotient(spark, pairs):
    pairs = pairs + [(23, 160), (1, 8), (0, 0), (5, 0)]
    df = spark.createDataFrame(pairs, "n bigint, d bigint")
    got = [r["p"] for r in df.select(pct_half_up(F.col("n"), F.col("d")).alias("p")).collect()]
    assert got == [python_pct(n, d) for n, d in pairs]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(1, 10**6)), min_size=1, max_size=40))
def test_money_ratio_rounds_half_up_for_negative_values_too(spark, pairs):
    df = spark.createDataFrame([(Decimal(n) / 100, d) for n, d in pairs], "s decimal(38,6), c bigint")
    got = [r["m"] for r in df.select(ratio_half_up(F.col("s"), F.col("c")).alias("m")).collect()]
    expected = [
        float((Decimal(n) / 100 / d).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)) for n, d in pairs
    ]
    assert got == expected


line_text = st.one_of(st.none(), st.text(alphabet=st.sampled_from(list("ab \t\r\né") + ["\n"]), max_size=12))


@settings(max_examples=25, deadline=None)
@given(st.lists(line_text, min_size=1, max_size=30))
def test_masking_replaces_each_non_empty_line(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    out = df.select(mask_lines(F.col("t")).alias("m"), has_clear_line(mask_lines(F.col("t"))).alias("clear")).collect()
    assert [r["m"] for r in out] == [python_mask(t) for t in texts]
    assert not any(r["clear"] for r in out)
