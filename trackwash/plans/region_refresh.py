"""Correct the places of stored events when a newer geolocation file arrives."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackwash.operators.region import PLACE_COLUMNS, STATUS_OK, RegionLookup, changed_ranges, validate_ranges
from trackwash.plans.cleanse import cleanse
from trackwash.plans.common import Inputs
from trackwash.plans.tables import CLEAN_KEY, CLEAN_PARTITIONS, merge_clean_events
from trackwash.session import new_work_dir

NEW = {c: f"new_{c}" for c in PLACE_COLUMNS}


@dataclass(frozen=True)
class Refresh:
    """``changes``: the corrected events with old and new place; ``rejected``: unusable lines of the new file."""

    table: DataFrame
    changes: DataFrame
    rejected: DataFrame


def refresh_regions(stored: DataFrame, old_ranges: DataFrame, new_ranges: DataFrame, folder: str) -> Refresh:
    """Give the events of a day-partitioned table the places of a newer range file.

    Only addresses whose place differs between the files are looked up.  Days
    with such events are written again to ``folder``, corrected, beside the report
    and the rejected lines; the table returned reads all other days from where
    they are.  Nothing stored before is overwritten.  Events that have the new
    place already don't change, so a second run corrects nothing.
    """
    spark = stored.sparkSession

    def store(rows: DataFrame, name: str, *partitions: str) -> DataFrame:
        rows.write.partitionBy(*partitions).parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    lines = validate_ranges(new_ranges)
    rejected = store(lines.where(F.col("status") != STATUS_OK), "rejected")
    usable = lines.where(F.col("status") == STATUS_OK).drop("status")
    moved = RegionLookup(store(changed_ranges(old_ranges, usable), "moved"))
    narrow = stored.select(*CLEAN_KEY, *CLEAN_PARTITIONS, "ip", *PLACE_COLUMNS)
    found = moved.lookup(narrow, "ip", NEW, keep_misses=False)
    differs = ~F.struct(*PLACE_COLUMNS).eqNullSafe(F.struct(*[F.col(NEW[c]).alias(c) for c in PLACE_COLUMNS]))
    changes = store(found.where(differs), "changes")

    # An event's day is NULL if its time is unusable, so days are compared as structs.
    day = F.struct(*CLEAN_PARTITIONS)
    days = changes.select(F.to_json(day).alias("_day")).distinct()
    keyed = stored.withColumn("_day", F.to_json(day))
    places = changes.select(*CLEAN_KEY, *NEW.values(), F.lit(True).alias("_changed"))
    touched = keyed.join(days, "_day", "left_semi").drop("_day").join(places, CLEAN_KEY, "left")
    corrected = touched.withColumns({c: F.when(F.col("_changed"), F.col(NEW[c])).otherwise(F.col(c)) for c in PLACE_COLUMNS})
    corrected = store(corrected.select(stored.columns), "days", *CLEAN_PARTITIONS)
    table = keyed.join(days, "_day", "left_anti").drop("_day").unionByName(corrected)
    return Refresh(table, changes, rejected)


def change_report(changes: DataFrame) -> DataFrame:
    return changes.select(
        "kpart", F.col("offset").alias("msg_pos"), "ip",
        *[F.col(c).alias(f"old_{c}") for c in PLACE_COLUMNS], *[F.col(NEW[c]).alias(c) for c in PLACE_COLUMNS],
    )


def refresh_regions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load the cleansed events with the present range file, refresh them from the next one, and report the changes."""
    inputs, work = Inputs(spark, folder), new_work_dir(spark, "region_refresh")
    merge_clean_events(spark, f"{work}/table", cleanse(inputs.app_accepted(), inputs.lookup(), keep=CLEAN_KEY))
    stored = spark.read.parquet(f"{work}/table")
    return change_report(refresh_regions(stored, inputs.lookup().ranges, inputs.tables["ip_ranges_next"], f"{work}/refresh").changes)
