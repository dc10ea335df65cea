"""Merchant risk history: current record per merchant, listings, and enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions.numeric import pct_half_up
from txnrisk.operators.joins import join_lookup
from txnrisk.schemas import MERCHANT_COLUMNS

# Fields compared, in order, to pick a merchant's current record: newest
# last_updated first, then the higher score, blacklisted above not, then the
# greater status and flag date. Spark orders null below any value in a struct.
_LATEST_ORDER = ["last_updated", "risk_score", "is_blacklisted", "compliance_status", "last_flagged_date"]


def latest_merchant_risk(updates: DataFrame) -> DataFrame:
    """Current risk record per merchant: the newest row of the merchant history.

    Rows with a null merchant are ignored; merchant text is compared exactly.
    A ``max`` over a struct is used instead of a ranking window, so the work is
    a hash-partitioned aggregate with map-side combining: a merchant with very
    many records never lands whole in one task.
    """
    best = F.max(F.struct(*[F.col(c) for c in _LATEST_ORDER])).alias("_best")
    return (
        updates.filter(F.col("merchant").isNotNull())
        .groupBy("merchant")
        .agg(best)
        .select("merchant", *[F.col(f"_best.{c}").alias(c) for c in MERCHANT_COLUMNS if c != "merchant"])
    )


def merchant_risk_summary(updates: DataFrame) -> DataFrame:
    """How stable each merchant's feed risk is: records, time span, score range, current score, flags.

    One row per non-null merchant. ``latest_risk_score`` is the score of the
    record :func:`latest_merchant_risk` keeps. All measures are combining
    aggregates, so a merchant with very many records is reduced map-side.
    """
    best = F.max(F.struct(*[F.col(c) for c in _LATEST_ORDER]))
    return (
        updates.filter(F.col("merchant").isNotNull())
        .groupBy("merchant")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.min("last_updated").alias("first_updated"),
            F.max("last_updated").alias("last_updated"),
            F.min("risk_score").alias("min_risk_score"),
            F.max("risk_score").alias("max_risk_score"),
            best.getField("risk_score").alias("latest_risk_score"),
            F.count_if(F.col("is_blacklisted")).alias("blacklisted_records"),
            F.count_distinct("compliance_status").alias("statuses"),
        )
    )


def high_risk_merchants(updates: DataFrame, above: int = 70) -> DataFrame:
    """Risk records with a score strictly above ``above``, over the whole history."""
    return updates.filter(F.col("risk_score") > above).select("merchant", "risk_score")


def blacklisted_merchants(updates: DataFrame) -> DataFrame:
    """Risk records that mark the merchant as blacklisted, over the whole history."""
    return updates.filter(F.col("is_blacklisted")).select("merchant", "is_blacklisted")


def enrich(txns: DataFrame, latest: DataFrame) -> DataFrame:
    """Left join transactions to the current merchant record on exact merchant text.

    Unknown and null merchants keep null risk fields; every transaction row is
    kept exactly once (``latest`` has one row per merchant). Spark broadcasts the
    merchant table while its size in bytes is below ``spark.sql.autoBroadcastJoinThreshold``;
    beyond it, the join shuffles and busy merchants are split over tasks.
    """
    return join_lookup(txns, latest, ["merchant"], "left")


def merchant_versions(updates: DataFrame) -> DataFrame:
    """What was known of each merchant when: the current record from each update's time on.

    ``(merchant, known_from, known_until, *risk fields)``; the last version has no end. Times are
    ``last_updated`` read as UTC; records without a readable time were never known in time and
    are left out. Of the records up to a moment, the one :func:`latest_merchant_risk` would choose counts.
    """
    text = F.col("last_updated")
    readable = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z")
    time = F.when(readable, F.concat(text, F.lit("Z")).try_cast("timestamp"))
    timed = updates.withColumn("known_from", time).filter(F.col("merchant").isNotNull() & F.col("known_from").isNotNull())
    by_time = Window.partitionBy("merchant").orderBy("known_from")
    best = timed.groupBy("merchant", "known_from").agg(F.max(F.struct(*_LATEST_ORDER)).alias("best"))
    return best.select("merchant", "known_from", F.lead("known_from").over(by_time).alias("known_until"), F.max("best").over(by_time).alias("best")).select(
        "merchant", "known_from", "known_until", *[F.col(f"best.{c}").alias(c) for c in MERCHANT_COLUMNS if c != "merchant"])


def enrich_as_of(txns: DataFrame, updates: DataFrame, at: str) -> DataFrame:
    """Left join transactions to the merchant record that was current at their time ``at`` (a timestamp column).

    Versions are listed for each day that they cover, so a transaction meets only those of its own
    day, and a busy merchant's days lie in different tasks.
    """
    day = lambda time: F.floor(F.unix_seconds(time) / 86400)
    first, last = txns.agg(F.min(day(F.col(at))), F.max(day(F.col(at)))).first()
    covered = F.sequence(F.greatest(day(F.col("known_from")), F.lit(first)), F.least(F.coalesce(day(F.col("known_until")), F.lit(last)), F.lit(last)))
    fields = [c for c in MERCHANT_COLUMNS if c != "merchant"]
    until_first = F.coalesce(day(F.col("known_until")) >= F.lit(first), F.lit(True))
    versions = merchant_versions(updates).filter((day(F.col("known_from")) <= F.lit(last)) & until_first).select(
        F.explode(F.transform(covered, lambda d: F.struct("merchant", d.alias("day")))).alias("_known"), "known_from", "known_until", *fields)
    keyed = txns.withColumn("_asked", F.when(F.col("merchant").isNotNull(), F.struct("merchant", day(F.col(at)).alias("day"))))
    then = (F.col("_asked") == F.col("_known")) & (F.col("known_from") <= F.col(at)) & (F.col("known_until").isNull() | (F.col(at) < F.col("known_until")))
    return keyed.join(versions, then, "left").drop("_asked", "_known", "known_from", "known_until")


def enrichment_coverage(txns: DataFrame, latest: DataFrame) -> DataFrame:
    """How many transactions found their merchant in the risk feed (``latest`` has one row per merchant).

    One row: total, matched, unmatched (non-null merchant without a feed record),
    null-merchant rows and the match rate in percent (half-up, 2 places).
    """
    known = latest.select("merchant").withColumn("_known", F.lit(True))
    joined = join_lookup(txns.select("merchant"), known, ["merchant"], "left")
    agg = joined.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("_known").isNotNull()).alias("matched_rows"),
        F.count_if(F.col("merchant").isNotNull() & F.col("_known").isNull()).alias("unmatched_rows"),
        F.count_if(F.col("merchant").isNull()).alias("null_merchant_rows"),
    )
    return agg.withColumn("match_rate_pct", pct_half_up(F.col("matched_rows"), F.col("total_rows")))
