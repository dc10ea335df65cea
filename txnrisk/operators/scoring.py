"""Silver: enrichment, age band, masking, per-batch card velocity and rule scoring.

``build_silver`` is shared by the batch job over the history export and by the
streaming job's micro-batches; only the batch column differs.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.config import DEFAULT_RULES, RuleConfig
from txnrisk.functions.age import age_band
from txnrisk.functions.privacy import card_hash, mask_lines
from txnrisk.functions.timefmt import event_slot
from txnrisk.operators.joins import join_lookup
from txnrisk.operators.merchants import enrich
from txnrisk.schemas import MASKED_COLUMNS, SILVER_COLUMNS

# Stand-ins that let null batch ids and null card hashes join as ordinary keys.
_NULL_BATCH = -(2**63)
_NULL_CARD = ""


def _velocity_key(batch: Column, card: Column) -> list[Column]:
    return [
        F.coalesce(batch, F.lit(_NULL_BATCH)).alias("_vk_batch"),
        F.coalesce(card, F.lit(_NULL_CARD)).alias("_vk_card"),
    ]


def _velocity_counts(df: DataFrame, batch: Column, card: Column) -> DataFrame:
    return (
        df.select(*_velocity_key(batch, card), F.col("transaction_id"))
        .groupBy("_vk_batch", "_vk_card")
        .agg(F.count("transaction_id").cast("int").alias("txn_count_in_batch"))
    )


def card_velocity_counts(txns: DataFrame, batch_col: str = "batch_id") -> DataFrame:
    """Non-null transaction ids per (batch, card hash) of canonical rows; null batch and null card are keys too.

    Reads only three columns and aggregates with map-side combining, so a card
    that holds a large share of all rows is counted without gathering its rows.
    """
    return _velocity_counts(txns, F.col(batch_col), card_hash(F.col("cc_num")))


def _flag(cond: Column) -> Column:
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def signal_flags(df: DataFrame, rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """The four 0/1 signals, the weighted score and the fraud flag; nulls give 0, never null."""
    df = df.withColumns(
        {
            "high_amount_flag": _flag(F.col("amt") > F.lit(rules.amount_threshold)),
            "high_velocity_flag": _flag(F.col("txn_count_in_batch") >= F.lit(rules.velocity_threshold)),
            "high_risk_merchant_flag": _flag(F.col("risk_score") >= F.lit(rules.merchant_risk_threshold)),
            "blacklisted_merchant_flag": _flag(F.col("is_blacklisted")),
        }
    )
    score = (
        F.col("high_amount_flag") * rules.amount_weight
        + F.col("high_velocity_flag") * rules.velocity_weight
        + F.col("high_risk_merchant_flag") * rules.merchant_risk_weight
        + F.col("blacklisted_merchant_flag") * rules.blacklist_weight
    )
    df = df.withColumn("risk_score_computed", score.cast("int"))
    return df.withColumn("fraud_flag", F.col("risk_score_computed") >= F.lit(rules.fraud_cutoff))


def possible_scores(rules: RuleConfig = DEFAULT_RULES) -> list[int]:
    """Every value ``risk_score_computed`` can take: the sums of all subsets of the four weights."""
    weights = [rules.amount_weight, rules.velocity_weight, rules.merchant_risk_weight, rules.blacklist_weight]
    sums = {0}
    for w in weights:
        sums |= {s + w for s in sums}
    return sorted(sums)


def mask_person(txns: DataFrame, as_of: str | date | None = None) -> DataFrame:
    """Age band derived from the clear birth date, personal lines masked; the card number stays."""
    return txns.withColumn("age_group", age_band(F.col("dob"), as_of)).withColumns({c: mask_lines(F.col(c)) for c in MASKED_COLUMNS})


def mask(enriched: DataFrame, as_of: str | date | None = None) -> DataFrame:
    """Age band derived, card hashed, personal lines masked. ``cc_num`` is still there for the caller to leave out."""
    return mask_person(enriched, as_of).withColumn("cc_num_hash", card_hash(F.col("cc_num")))


def enrich_and_mask(txns: DataFrame, latest: DataFrame, as_of: str | date | None = None) -> DataFrame:
    """Silver before scoring: merchant risk joined, age band derived, card hashed, personal lines masked.

    Enough for every use that reads no velocity, signal or score, and free of the join that counts velocity.
    ``cc_num`` is still there; whoever stores or shows the rows must leave it out.
    """
    return mask(enrich(txns, latest), as_of)


def score(
    masked: DataFrame, counts: DataFrame, rules: RuleConfig = DEFAULT_RULES, batch_col: str = "batch_id", keep: list[str] | None = None
) -> DataFrame:
    """Silver rows from masked ones: velocity from ``counts`` (see :func:`card_velocity_counts`), signals, score and flag.

    Output columns are the Silver order followed by ``batch_col`` and any ``keep`` columns.
    """
    keyed = masked.select("*", *_velocity_key(F.col(batch_col), F.col("cc_num_hash")))
    with_velocity = join_lookup(keyed, counts, ["_vk_batch", "_vk_card"], "inner")
    return signal_flags(with_velocity, rules).select(*SILVER_COLUMNS, batch_col, *(keep or []))


def with_velocity(txns: DataFrame, batch_col: str = "batch_id") -> DataFrame:
    """``txns`` with ``txn_count_in_batch``: non-null transaction ids of the same batch and card, nulls being equal.

    All columns of ``txns`` are shuffled here, so callers add what can be derived from them afterwards.
    Batch and card travel inside the join key. A struct is never null itself, and its null fields are equal.
    The counts are grouped by the two columns and not by the struct, so that adaptive execution may
    split a busy card's rows, see :func:`join_lookup`.
    """
    key = F.struct(F.col(batch_col).alias("batch"), F.col("cc_num").alias("card")).alias("_velocity_key")
    counts = txns.groupBy(batch_col, "cc_num").agg(F.count("transaction_id").cast("int").alias("txn_count_in_batch"))
    keyed = txns.select(key, *(c for c in txns.columns if c not in (batch_col, "cc_num")))
    counted = keyed.join(counts.select(key, "txn_count_in_batch"), "_velocity_key")
    return counted.withColumns({batch_col: F.col("_velocity_key.batch"), "cc_num": F.col("_velocity_key.card")}).drop("_velocity_key")


def build_silver(
    txns: DataFrame,
    latest: DataFrame,
    rules: RuleConfig = DEFAULT_RULES,
    as_of: str | date | None = None,
    batch_col: str = "batch_id",
    keep: list[str] | None = None,
) -> DataFrame:
    """Enrich, mask and score canonical transactions; one Silver row per input row.

    ``txns`` holds the 21 canonical columns and ``batch_col``. Steps, in order:
    age band from the clear birth date; every non-empty line of both names,
    street and birth date masked; per-(batch, card) velocity; left join to the
    current merchant record; SHA-256 card hash (the card number is dropped);
    the four rule signals, weighted score and fraud flag. Output columns are those of :func:`score`.

    Velocity is counted by an aggregate joined back on (batch, card) rather than
    an analytic window, so a hot card's count is pre-aggregated map-side and
    its rows can be split over tasks. That join shuffles whole rows, so the merchant
    fields and the long card hash are added behind it.
    """
    enriched = enrich(with_velocity(mask_person(txns, as_of), batch_col), latest)
    hashed = enriched.withColumn("cc_num_hash", card_hash(F.col("cc_num")))
    return signal_flags(hashed, rules).select(*SILVER_COLUMNS, batch_col, *(keep or []))


def rescore(
    silver: DataFrame, changes: DataFrame, keys: list[str], values: list[str], rules: RuleConfig = DEFAULT_RULES
) -> DataFrame:
    """Silver rows with newer ``values`` (velocity or merchant fields) where ``changes`` has their ``keys``, scored again.

    ``changes`` has one row per key, and its values replace the old ones, nulls too. All other rows
    stay as they are; so does the column order.
    """
    fresh = changes.select(*keys, F.struct(*values).alias("_fresh"))
    joined = join_lookup(silver, fresh, keys, "left")
    updated = joined.withColumns({v: F.when(F.col("_fresh").isNotNull(), F.col(f"_fresh.{v}")).otherwise(F.col(v)) for v in values})
    return signal_flags(updated, rules).select(*silver.columns)


def with_event_batches(txns: DataFrame, slot_seconds: int, batch_col: str = "batch_id") -> DataFrame:
    """Add ``batch_col``: the event-time slot of each row (null when the time is unreadable)."""
    return txns.withColumn(batch_col, event_slot(F.col("event_timestamp"), slot_seconds))
