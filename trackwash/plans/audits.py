"""Reports on retention, session lengths and the completeness of the message log.

Groups may be as large as a country, a day or a broker partition, so whatever
needs an order is first cut into blocks: windows order the rows of one block,
and a second, small window joins the blocks up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackwash.functions import calendar_parts, epoch_millis
from trackwash.operators.filters import require_client_id
from trackwash.plans.cleanse import cleansed_distinct
from trackwash.plans.common import OFFSET_MINUTES, Inputs
from trackwash.plans.reports import local_day, sessions

OFFSETS_PER_BLOCK = 1_000_000
# Width of the blocks that session lengths are ranked in.
LENGTH_BLOCK_MS = 10_000


def offset_gaps(messages: DataFrame, block: int = OFFSETS_PER_BLOCK) -> DataFrame:
    """Runs of missing offsets between received messages of each (topic, kpart)."""
    log = ["topic", "kpart"]
    received = messages.where("pos is not null").groupBy(*log, "pos").agg(F.min("ingest_time").alias("time"))
    here = received.select(*log, F.floor(F.col("pos") / block).alias("_block"), F.struct("pos", "time").alias("a"))
    inside = here.withColumn("b", F.lead("a").over(Window.partitionBy(*log, "_block").orderBy("a.pos")))
    edges = here.groupBy(*log, "_block").agg(F.min("a").alias("_least"), F.max("a").alias("a"))
    between = edges.withColumn("b", F.lead("_least").over(Window.partitionBy(*log).orderBy("_block")))
    pairs = inside.select(*log, "a", "b").unionByName(between.select(*log, "a", "b"))
    return pairs.where("b.pos > a.pos + 1").select(
        *log,
        (F.col("a.pos") + 1).alias("first_missing"),
        (F.col("b.pos") - 1).alias("last_missing"),
        (F.col("b.pos") - F.col("a.pos") - 1).alias("missing"),
        F.col("a.time").alias("before_time"),
        F.col("b.time").alias("after_time"),
    )


def offset_gap_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    return offset_gaps(Inputs(spark, folder).tables.raw_messages)


def retention(visits: DataFrame) -> DataFrame:
    """Of the users first seen on a day, how many are active each number of days later.

    ``visits`` has ``uid`` and ``date``, any number of rows for each pair.
    """
    days = visits.distinct().withColumn("_first", F.min("date").over(Window.partitionBy("uid")))
    active = days.groupBy("_first", F.datediff("date", "_first").alias("day_n")).agg(F.count(F.lit(1)).alias("users"))
    size = F.max(F.when(F.col("day_n") == 0, F.col("users"))).over(Window.partitionBy("_first"))
    return active.withColumn("cohort_size", size).select(
        F.date_format("_first", "yyyyMMdd").alias("cohort_dt"), "day_n", "users", "cohort_size",
        (F.col("users") / F.col("cohort_size")).alias("retention"),
    )


def retention_cohorts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Retention by first day, for events with a client id, a user and a usable server time."""
    events = require_client_id(Inputs(spark, folder).app_accepted().select("clt", "uid", "server_time"))
    parts = calendar_parts(epoch_millis(F.col("server_time")), OFFSET_MINUTES)
    date = F.make_date(*[parts[p].cast("int") for p in ("year", "month", "day")])
    used = events.where(F.col("uid").isNotNull() & (F.col("server_time") > 0)).select("uid", date.alias("date"))
    return retention(used.where("date is not null"))


def exact_medians(rows: DataFrame, keys: list[str], value: str, block: int) -> DataFrame:
    """``keys, n, median`` of a whole-number column: the mean of the two middle values if ``n`` is even.

    The counts of blocks of values tell which blocks hold the middle ranks, and
    only those are put in order.  Null keys are keys like any other.
    """
    counts = rows.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    counts = counts.withColumn("_block", F.floor(F.col(value) / block))
    blocks = counts.groupBy(*keys, "_block").agg(F.sum("_c").alias("_size"))
    group = Window.partitionBy(*keys)
    upto = F.sum("_size").over(group.orderBy("_block"))
    blocks = blocks.select(*keys, "_block", (upto - F.col("_size")).alias("_before"), upto.alias("_upto"),
                           F.sum("_size").over(group).alias("n"))

    def covers(rank: Column, before: str, upto: str) -> Column:
        return (rank >= F.col(before)) & (rank < F.col(upto))

    low, high = F.floor((F.col("n") - 1) / 2), F.floor(F.col("n") / 2)
    middle = blocks.where(covers(low, "_before", "_upto") | covers(high, "_before", "_upto")).alias("m")
    same = [F.col(f"m.{k}").eqNullSafe(F.col(f"c.{k}")) for k in [*keys, "_block"]]
    near = counts.alias("c").join(middle, same).select("c.*", "m._before", "m.n")
    near = near.withColumn(
        "_to", F.col("_before") + F.sum("_c").over(Window.partitionBy(*keys, "_block").orderBy(value))
    ).withColumn("_from", F.col("_to") - F.col("_c"))
    return near.groupBy(*keys, "n").agg(
        ((F.max(F.when(covers(low, "_from", "_to"), F.col(value)))
          + F.max(F.when(covers(high, "_from", "_to"), F.col(value)))) / 2).alias("median")
    )


def session_summary_by_country_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions by country of their first event and day of their start, with the median length."""
    rows = cleansed_distinct(Inputs(spark, folder), ["uid", "server_time", "country"])
    events = rows.where(F.col("uid").isNotNull() & (F.col("server_time") > 0)).select(
        "uid", epoch_millis(F.col("server_time")).alias("ms"), "kpart", "offset", "country"
    )
    found = sessions(events.where("ms is not null"), "uid", "ms", first=("kpart", "offset", "country"))
    lengths = found.select(
        "country", local_day(F.col("session_start")).alias("dt"),
        (F.unix_millis("session_end") - F.unix_millis("session_start")).alias("ms"),
    )
    medians = exact_medians(lengths.where("dt is not null"), ["country", "dt"], "ms", LENGTH_BLOCK_MS)
    return medians.select("country", "dt", F.col("n").alias("sessions"), (F.col("median") / 1000).alias("median_seconds"))
