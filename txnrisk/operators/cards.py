"""What a card's own history tells: rolling activity, impossible journeys and the holder's profile over time.

A card may hold a large share of all transactions, so no step here sorts a whole card in one task.
Its time line is cut into slices (a day by default); what a slice needs to know of earlier ones is
one small row for each slice of a card.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions.age import age_band
from txnrisk.functions.numeric import money, round_money_half_up
from txnrisk.functions.privacy import card_hash
from txnrisk.operators.joins import join_lookup

HOUR = 3600
DAY = 24 * HOUR
EARTH_RADIUS_KM = 6371.0

#: Attributes of a card holder that a profile version keeps.
PROFILE_COLUMNS = ["gender", "state", "city", "job"]


def _slice(time: str | Column, slice_seconds: int) -> Column:
    return F.floor(F.col(time) / slice_seconds if isinstance(time, str) else time / slice_seconds)


def rolling_card_signals(
    txns: DataFrame, recent_seconds: int = HOUR, usual_seconds: int = 30 * DAY, slice_seconds: int = DAY, id_col: str = "row_index"
) -> DataFrame:
    """Per transaction: the card's transactions and spend of the last hour, and its usual amount before that.

    ``txns`` has ``id_col`` (unique), ``cc_num``, ``unix_time`` and ``amt``. The last hour is everything
    after ``unix_time - recent_seconds`` up to the transaction's own second, whatever the order of rows;
    the usual amount is the mean of the ``usual_seconds`` before, without the last hour. Missing, NaN and
    infinite amounts count as transactions only. Without a card or time all three measures are null.

    Every window is the difference of two running totals of the card, so each row is looked at three
    times whatever the windows' lengths. Amounts are summed as decimals, so differences are exact.
    """
    known = F.col("cc_num").isNotNull() & F.col("unix_time").isNotNull()
    amount = money(F.col("amt"))
    zero = F.lit(0).cast("decimal(38,6)")
    # The totals up to now, up to an hour ago and up to 30 days ago; only the first point adds to them.
    ends = F.array(*(F.struct(F.lit(i).alias("end"), (F.col("unix_time") - back).alias("at"))
                     for i, back in enumerate((0, recent_seconds, usual_seconds))))
    points = txns.filter(known).select(id_col, "cc_num", amount.alias("amount"), F.explode(ends).alias("p")).select(
        id_col, "cc_num", "p.*", _slice("p.at", slice_seconds).alias("slice"),
        F.when(F.col("p.end") == 0, 1).otherwise(0).cast("long").alias("txns"),
        F.when((F.col("p.end") == 0) & F.col("amount").isNotNull(), 1).otherwise(0).cast("long").alias("amounts"),
        F.when(F.col("p.end") == 0, F.coalesce("amount", zero)).otherwise(zero).alias("spent"))
    measures = ["txns", "amounts", "spent"]
    earlier = Window.partitionBy("cc_num").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    before = points.groupBy("cc_num", "slice").agg(*(F.sum(m).alias(m) for m in measures)).select(
        "cc_num", "slice", *(F.coalesce(F.sum(m).over(earlier), F.lit(0)).alias(f"{m}_before") for m in measures))
    within = Window.partitionBy("cc_num", "slice").orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    running = points.select(id_col, "cc_num", "slice", "end", *(F.sum(m).over(within).alias(m) for m in measures))
    totals = join_lookup(running, before, ["cc_num", "slice"], "inner").groupBy(id_col).agg(
        *(F.max(F.when(F.col("end") == i, F.col(m) + F.col(f"{m}_before"))).alias(f"{m}{i}") for m in measures for i in range(3)))
    spent = round_money_half_up(F.col("spent0") - F.col("spent1"))
    usual = (F.col("spent1") - F.col("spent2")).cast("double") / (F.col("amounts1") - F.col("amounts2"))
    measured = totals.select(
        id_col, (F.col("txns0") - F.col("txns1")).alias("txns_last_hour"),
        F.when(F.col("amounts0") > F.col("amounts1"), spent).alias("amount_last_hour"),
        F.when(F.col("amounts1") > F.col("amounts2"), usual).alias("usual_amount"))
    return measured.unionByName(txns.filter(~known).select(id_col), allowMissingColumns=True)


def with_previous(rows: DataFrame, values: list[str], slice_seconds: int = DAY) -> DataFrame:
    """``rows`` with ``slice`` and ``previous``: the ``values`` of the same card's row just before, by time and row index.

    ``rows`` has ``cc_num``, ``unix_time`` and ``row_index``, none null; ``previous`` is null for a card's first row.
    """
    here = F.struct("unix_time", "row_index", *values)
    sliced = rows.withColumn("slice", _slice("unix_time", slice_seconds))
    lasts = sliced.groupBy("cc_num", "slice").agg(F.max(here).alias("last"))
    before = lasts.select("cc_num", "slice", F.lag("last").over(Window.partitionBy("cc_num").orderBy("slice")).alias("before"))
    order = Window.partitionBy("cc_num", "slice").orderBy("unix_time", "row_index")
    near = sliced.withColumn("near", F.lag(here).over(order))
    return join_lookup(near, before, ["cc_num", "slice"], "inner").withColumn("previous", F.coalesce("near", "before")).drop("near", "before")


def great_circle_km(lat1: Column, long1: Column, lat2: Column, long2: Column) -> Column:
    """Distance of two places on a sphere of the earth's mean radius (haversine formula)."""
    half = lambda a, b: F.pow(F.sin((F.radians(b) - F.radians(a)) / 2), 2)
    chord = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(long1, long2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(F.lit(1.0), chord)))


def impossible_travel(txns: DataFrame, max_kmh: float = 900.0, slice_seconds: int = DAY) -> DataFrame:
    """Transactions too far from the card's one before for the time between, with distance and seconds.

    Distances are between merchant locations. Rows without a card, a time or a location on earth are
    passed over, so the ones around them are compared with each other.
    """
    placed = txns.filter(F.col("cc_num").isNotNull() & F.col("unix_time").isNotNull()
                         & F.col("merch_lat").between(-90, 90) & F.col("merch_long").between(-180, 180))
    pairs = with_previous(placed.select("row_index", "cc_num", "unix_time", "merch_lat", "merch_long"), ["merch_lat", "merch_long"], slice_seconds)
    same = (F.col("merch_lat") == F.col("previous.merch_lat")) & (F.col("merch_long") == F.col("previous.merch_long"))
    distance = great_circle_km(F.col("previous.merch_lat"), F.col("previous.merch_long"), F.col("merch_lat"), F.col("merch_long"))
    return (pairs.filter(F.col("previous").isNotNull())
            .select("row_index", F.col("previous.row_index").alias("previous_row_index"), F.when(same, 0.0).otherwise(distance).alias("distance_km"),
                    (F.col("unix_time") - F.col("previous.unix_time")).alias("seconds_between"))
            .filter(F.col("distance_km") * HOUR > F.col("seconds_between") * max_kmh))


def customer_versions(txns: DataFrame, as_of: str | None = None, slice_seconds: int = DAY) -> DataFrame:
    """Card holders' profiles with validity periods: a new version starts whenever the zip code changes.

    One row per run of a card's transactions with the same zip, numbered from 1. Each attribute is its
    last known value in the run, the age band that of the last row. Periods leave no gap: one ends when
    the next starts. Rows without card, zip or time are left out.
    """
    known = txns.filter(F.col("cc_num").isNotNull() & F.col("zip").isNotNull() & F.col("unix_time").isNotNull())
    rows = with_previous(known.select("row_index", "cc_num", "unix_time", "zip", "dob", *PROFILE_COLUMNS), ["zip"], slice_seconds)
    starts = F.when(F.col("previous.zip").eqNullSafe(F.col("zip")), 0).otherwise(1)
    order = Window.partitionBy("cc_num", "slice").orderBy("unix_time", "row_index")
    runs = rows.withColumn("start", starts).withColumn("run", F.sum("start").over(order))
    last = lambda value, at: F.max(F.when(F.col(value).isNotNull(), F.struct(*at, F.col(value).alias("value"))))
    moment = ["unix_time", "row_index"]
    # A run may go on over slices: its parts are summed up first, then numbered and joined.
    parts = runs.groupBy("cc_num", "slice", "run").agg(
        F.max("start").alias("start"), F.min("unix_time").alias("since"), F.count("*").alias("txn_count"), F.first("zip").alias("zip"),
        F.max(F.struct(*moment, "dob")).alias("end"), *(last(c, moment).alias(c) for c in PROFILE_COLUMNS))
    numbered = parts.withColumn("version", F.sum("start").over(Window.partitionBy("cc_num").orderBy("slice", "run")).cast("int"))
    versions = numbered.groupBy("cc_num", "version").agg(
        F.min("since").alias("since"), F.sum("txn_count").alias("txn_count"), F.first("zip").alias("zip"), F.max("end").alias("end"),
        *(F.max(c).alias(c) for c in PROFILE_COLUMNS))
    following = F.lead("since").over(Window.partitionBy("cc_num").orderBy("version"))
    return versions.withColumn("until", following).select(
        card_hash(F.col("cc_num")).alias("customer_id"), "version", F.col("gender.value").alias("gender"), F.col("state.value").alias("state"),
        F.col("city.value").alias("city"), "zip", F.col("job.value").alias("job"), age_band(F.col("end.dob"), as_of).alias("age_group"),
        F.timestamp_seconds("since").alias("valid_from"), F.timestamp_seconds("until").alias("valid_to"),
        F.col("until").isNull().alias("is_current"), "txn_count")
