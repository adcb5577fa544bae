"""What users did before and after they paid: payment attribution and experiment outcomes.

Both start from the first copy of every event, so replays and client retries add nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackwash.functions import ab_assignments, epoch_millis
from trackwash.functions.url import query_parameter
from trackwash.plans.common import Inputs

BLOCK_MS = 60 * 60 * 1000


def first_copies(events: DataFrame, columns: list[str]) -> DataFrame:
    """``ingest_time, kpart, offset`` and the columns of the copy of each event that reached the broker first.

    Events without an id (``eid`` 0) are told apart by their broker address.
    Copies meet in one aggregation, most of it before the shuffle.
    """
    address = [F.when(F.col("eid") == 0, F.col(c)).alias(f"own_{c}") for c in ("kpart", "offset")]
    first = F.min(F.struct("ingest_time", "kpart", "offset", *columns)).alias("first")
    return events.groupBy("eid", *address).agg(first).select("first.*")


def latest_before(rows: DataFrame, key: str, at: str, wanted: Column, touch: Column, block: int = BLOCK_MS) -> DataFrame:
    """The ``wanted`` rows with ``touch``, the greatest non-NULL touch of the same key strictly before ``at``.

    ``touch`` is a struct that starts with the row's ``at``.  Time is cut into
    blocks.  Rows are put in order only within the block of a key, and the last
    touch of a block is carried on over the later ones, so a very active key is
    spread over many tasks.  Rows whose key or ``at`` is NULL get no touch.
    """
    marked = rows.select("*", F.expr(f"`{at}` div {block}").alias("_block"), touch.alias("_touch"), wanted.alias("_wanted"))
    marked = marked.where(F.col("_wanted") | F.col("_touch").isNotNull())
    blocks = marked.groupBy(key, "_block").agg(F.max("_touch").alias("_last"))
    earlier = Window.partitionBy(key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.select(F.col(key).alias("_key"), F.col("_block").alias("_at_block"), F.last("_last", ignorenulls=True).over(earlier).alias("_carried"))
    # Touches at the very instant of a row are not before it, so whole instants are left out.
    inside = Window.partitionBy(key, "_block").orderBy(at).rangeBetween(Window.unboundedPreceding, -1)
    found = marked.withColumn("_inside", F.max("_touch").over(inside)).where("_wanted")
    joined = found.join(carried, (F.col(key) == F.col("_key")) & (F.col("_block") == F.col("_at_block")), "left")
    known = F.col(key).isNotNull() & F.col(at).isNotNull()
    return joined.select(*rows.columns, F.when(known, F.coalesce("_inside", "_carried")).alias("touch"))


def payment_attribution(events: DataFrame) -> DataFrame:
    """One row per payment, with the channel of the user's latest earlier page view that carried one."""
    rows = first_copies(events, ["uid", "clt", "amount", "paid", "server_time", "pg"]).where("clt != ''")
    rows = rows.select(
        "kpart", "offset", "uid", "amount", "paid",
        F.when(F.col("server_time") > 0, epoch_millis(F.col("server_time"))).alias("millis"),
        query_parameter(F.col("pg"), "channel").alias("channel"),
    )
    touch = F.when(
        F.col("uid").isNotNull() & F.col("millis").isNotNull() & (F.col("channel") != ""),
        F.struct("millis", "kpart", "offset", "channel"),
    )
    return latest_before(rows, "uid", "millis", F.col("paid"), touch).select(
        "kpart", F.col("offset").alias("msg_pos"), "uid", "amount",
        F.timestamp_millis("millis").alias("paid_at"),
        F.col("touch.channel").alias("channel"),
        F.timestamp_millis("touch.millis").alias("touched_at"),
    )


def experiment_outcome(events: DataFrame) -> DataFrame:
    """Users, payers, conversion and revenue per experiment and value; a user stays with the value seen first."""
    rows = first_copies(events, ["uid", "ab", "paid", "amount"]).where("uid is not null")
    exposures = rows.select("*", F.explode(ab_assignments(F.col("ab"))).alias("experiment", "val"))
    users = exposures.groupBy("experiment", "uid").agg(
        F.min(F.struct("ingest_time", "kpart", "offset", "val")).alias("first"),
        F.max("paid").alias("paid"),
        F.sum(F.when(F.col("paid"), F.col("amount")).otherwise(0.0)).alias("revenue"),
    )
    counts = users.groupBy("experiment", F.col("first.val").alias("val")).agg(
        F.count(F.lit(1)).alias("users"), F.count_if("paid").alias("payers"), F.sum("revenue").alias("revenue")
    )
    return counts.select("experiment", "val", "users", "payers", (F.col("payers") / F.col("users")).alias("conversion"), "revenue")


def payment_attribution_job(spark: SparkSession, folder: str) -> DataFrame:
    return payment_attribution(Inputs(spark, folder).app_accepted())


def ab_experiment_outcome_job(spark: SparkSession, folder: str) -> DataFrame:
    return experiment_outcome(Inputs(spark, folder).app_accepted())
