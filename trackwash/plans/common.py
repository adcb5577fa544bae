"""Shared inputs of the jobs over one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackwash.operators.decode import accepted, decode_payloads
from trackwash.operators.messages import admit_messages
from trackwash.operators.region import RegionLookup, usable_ranges, validate_ranges
from trackwash.sources.tables import Tables
from trackwash.spec import APP_TRACK_SCHEMA

APP_TOPIC = "app_track"
APP_OUTPUT_TOPIC = "app_track_clean"
WEB_TOPIC = "web_track"
OFFSET_MINUTES = 8 * 60


class Inputs:
    """Tables of a folder plus the derived inputs most jobs start from."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.tables = Tables(spark, folder)
        self._lookup: RegionLookup | None = None

    def app_messages(self) -> DataFrame:
        return admit_messages(self.tables.messages, APP_TOPIC)

    def app_decoded(self) -> DataFrame:
        """Every admitted app_track message with its decoded columns and reject pair."""
        return decode_payloads(self.app_messages(), APP_TRACK_SCHEMA)

    def app_accepted(self) -> DataFrame:
        return accepted(self.app_decoded())

    def range_status(self) -> DataFrame:
        return validate_ranges(self.tables.ip_ranges)

    def lookup(self) -> RegionLookup:
        if self._lookup is None:
            self._lookup = RegionLookup(usable_ranges(self.tables.ip_ranges))
        return self._lookup
