"""IP geolocation: loading and validating ranges, and the range lookup join.

Ranges are inclusive ``[ip_start, ip_end]`` pairs.  Lookup is an equi-join on
an address bucket (the number shifted right by ``shift`` bits) plus a
``between`` test, which Spark plans as a hash join instead of a nested loop.
Each range is exploded over the buckets it touches; because only disjoint
ranges serve lookups, the exploded table has at most
``ranges + 2**(32 - shift)`` rows.  That bound is checked before the table is
broadcast; beyond it the lookup runs over the distinct addresses with a
shuffle join instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackwash.functions.ip import MAX_IPV4, ip_to_number

RANGE_COLUMNS = ["ip_start", "ip_end", "country", "province", "city"]
PLACE_COLUMNS = ["country", "province", "city"]
UNKNOWN = "unknown"

STATUS_OK = "ok"
STATUS_BAD = "bad"
STATUS_OVERLAP = "overlap"

DEFAULT_SHIFT = 16
# Exploded range rows that may be broadcast to every executor.
DEFAULT_BROADCAST_ROWS = 2_000_000


def _explode_buckets(ranges: DataFrame, shift: int) -> DataFrame:
    return ranges.withColumn(
        "bucket",
        F.explode(F.sequence(F.shiftright("ip_start", shift), F.shiftright("ip_end", shift))),
    )


def validate_ranges(ranges: DataFrame, shift: int = DEFAULT_SHIFT) -> DataFrame:
    """Every distinct range line with a ``status``: ``bad``, ``overlap`` or ``ok``.

    A line is bad when a bound is NULL, reversed, or outside 0..2^32-1.  Two
    distinct good lines that share an address are both ``overlap``.  Overlap
    is found per address bucket: ranges are clipped to each bucket they touch
    and swept in start order inside it, so no task ever holds the whole table.
    """
    lines = ranges.select(*RANGE_COLUMNS).distinct()
    start, end = F.col("ip_start"), F.col("ip_end")
    bad = (
        start.isNull() | end.isNull() | (start > end)
        | (start < 0) | (end < 0) | (start > MAX_IPV4) | (end > MAX_IPV4)
    )
    bad_lines = lines.where(bad).withColumn("status", F.lit(STATUS_BAD))
    good = lines.where(~bad)

    pieces = _explode_buckets(good, shift).select(
        *RANGE_COLUMNS,
        "bucket",
        F.greatest(start, F.shiftleft("bucket", shift)).alias("cs"),
        F.least(end, F.shiftleft(F.col("bucket") + 1, shift) - 1).alias("ce"),
    )
    w = Window.partitionBy("bucket").orderBy("cs", "ce", *PLACE_COLUMNS)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    flagged = pieces.select(
        *RANGE_COLUMNS,
        (
            F.coalesce(F.max("ce").over(before) >= F.col("cs"), F.lit(False))
            | F.coalesce(F.lead("cs").over(w) <= F.col("ce"), F.lit(False))
        ).alias("shares"),
    )
    good_status = flagged.groupBy(*RANGE_COLUMNS).agg(
        F.when(F.max(F.col("shares").cast("int")) == 1, F.lit(STATUS_OVERLAP))
        .otherwise(F.lit(STATUS_OK))
        .alias("status")
    )
    return good_status.unionByName(bad_lines)


def usable_ranges(ranges: DataFrame, shift: int = DEFAULT_SHIFT) -> DataFrame:
    """The disjoint ranges that serve lookups."""
    return validate_ranges(ranges, shift).where(F.col("status") == STATUS_OK).drop("status")


def changed_ranges(old: DataFrame, new: DataFrame, shift: int = DEFAULT_SHIFT) -> DataFrame:
    """Disjoint ranges of the addresses whose place differs between two range tables, with their new place.

    Both tables must be disjoint.  Their bounds are swept together, in each
    address bucket by itself; an address that a table doesn't list is ``unknown``.
    """
    unknown = F.struct(*[F.lit(UNKNOWN).alias(c) for c in PLACE_COLUMNS])

    def bounds(ranges: DataFrame, side: str) -> DataFrame:
        first = F.greatest("ip_start", F.shiftleft("bucket", shift))
        after = F.least(F.col("ip_end") + 1, F.shiftleft(F.col("bucket") + 1, shift))
        starts = F.struct(first.alias("at"), F.struct(F.lit(True).alias("listed"), F.struct(*PLACE_COLUMNS).alias("place")).alias(side))
        ends = F.struct(after.alias("at"), F.struct(F.lit(False).alias("listed"), unknown.alias("place")).alias(side))
        return _explode_buckets(ranges, shift).select("bucket", F.inline(F.array(starts, ends)))

    # Where one range ends and the next starts, the start counts.
    both = bounds(old, "old").unionByName(bounds(new, "new"), allowMissingColumns=True)
    points = both.groupBy("bucket", "at").agg(F.max("old").alias("old"), F.max("new").alias("new"))
    sweep = Window.partitionBy("bucket").orderBy("at")

    def place(side: str) -> Column:
        return F.coalesce(F.last(side, ignorenulls=True).over(sweep)["place"], unknown).alias(side)

    spans = points.select("at", F.lead("at").over(sweep).alias("after"), place("old"), place("new"))
    changed = spans.where(F.col("after").isNotNull() & ~F.col("old").eqNullSafe(F.col("new")))
    return changed.select(F.col("at").alias("ip_start"), (F.col("after") - 1).alias("ip_end"), "new.*")


class RegionLookup:
    """Left range lookup of an address column against disjoint ranges.

    ``ranges`` must already be disjoint (see ``usable_ranges``).  The size
    check runs once, on first use, and decides between a broadcast hash join
    and a shuffle join over distinct addresses.
    """

    def __init__(
        self,
        ranges: DataFrame,
        shift: int = DEFAULT_SHIFT,
        broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
        validated: bool = True,
    ):
        self.shift = shift
        self.broadcast_rows = broadcast_rows
        self.ranges = ranges if validated else usable_ranges(ranges, shift)
        self._broadcastable: bool | None = None
        self._cached = False
        self._buckets = _explode_buckets(self.ranges.select(*RANGE_COLUMNS), shift).select(
            F.col("bucket").alias("_r_bucket"),
            F.col("ip_start").alias("_r_start"),
            F.col("ip_end").alias("_r_end"),
            *[F.col(c).alias(f"_r_{c}") for c in PLACE_COLUMNS],
        )

    @property
    def broadcastable(self) -> bool:
        """Whether the exploded ranges fit the broadcast bound (checked once).

        A table that fits is small, so it is cached for the join that follows
        (and for every micro-batch of a stream) instead of being validated
        again.
        """
        if self._broadcastable is None:
            n = self.ranges.count()
            self._broadcastable = n + (1 << (32 - self.shift)) <= self.broadcast_rows
            if self._broadcastable:
                self._buckets = self._buckets.cache()
        return self._broadcastable

    def _match(self, keyed: DataFrame, buckets: DataFrame) -> DataFrame:
        cond = (F.col("_ipb") == F.col("_r_bucket")) & F.col("_ipn").between(
            F.col("_r_start"), F.col("_r_end")
        )
        return keyed.join(buckets, cond, "left")

    def places(self, matched: Column, names: dict[str, str]) -> list[Column]:
        return [
            F.when(matched, F.col(f"_r_{c}")).otherwise(F.lit(UNKNOWN)).alias(names.get(c, c))
            for c in PLACE_COLUMNS
        ]

    def lookup(
        self, df: DataFrame, ip: str | Column, names: dict[str, str] | None = None, keep_misses: bool = True
    ) -> DataFrame:
        """``df`` plus country, province and city of ``ip`` (``unknown`` on any miss).

        ``names`` renames the three output columns.  A matched range's values
        are kept as stored, NULLs included.  Rows that no range matches can be left out.
        """
        names = names or {}
        ip_col = F.col(ip) if isinstance(ip, str) else ip
        keyed = df.withColumn("_ipn", ip_to_number(ip_col.cast("string"))).withColumn(
            "_ipb", F.shiftright("_ipn", self.shift)
        )
        if self.broadcastable:
            joined = self._match(keyed, F.broadcast(self._buckets))
            matched = F.col("_r_start").isNotNull()
            joined = joined if keep_misses else joined.where(matched)
            return joined.select(*df.columns, *self.places(matched, names))
        # Fallback for very large range tables: resolve each distinct address
        # once (the hot addresses collapse in the map-side distinct), then join
        # the small address -> place table back; AQE splits skewed partitions.
        addresses = keyed.select("_ipn", "_ipb").where(F.col("_ipn").isNotNull()).distinct()
        resolved = self._match(addresses, self._buckets).where(F.col("_r_start").isNotNull())
        resolved = resolved.select(
            F.col("_ipn").alias("_hit_n"), F.lit(True).alias("_hit"),
            *[F.col(f"_r_{c}") for c in PLACE_COLUMNS],
        )
        joined = keyed.join(resolved, keyed["_ipn"] == resolved["_hit_n"], "left" if keep_misses else "inner")
        return joined.select(*df.columns, *self.places(F.col("_hit").isNotNull(), names))


# DuckDB statement of the same statuses over the range table (as view
# ``ip_ranges``); the tests run it as an independent check.
RANGE_STATUS_SQL = """
WITH lines AS (SELECT DISTINCT ip_start, ip_end, country, province, city FROM ip_ranges),
good AS (
  SELECT * FROM lines
  WHERE ip_start IS NOT NULL AND ip_end IS NOT NULL AND ip_start <= ip_end
    AND ip_start BETWEEN 0 AND 4294967295 AND ip_end BETWEEN 0 AND 4294967295
),
shared AS (
  SELECT DISTINCT a.ip_start, a.ip_end, a.country, a.province, a.city
  FROM good a JOIN good b
    ON a.ip_start <= b.ip_end AND b.ip_start <= a.ip_end
   AND (a.ip_start, a.ip_end, a.country, a.province, a.city)
       IS DISTINCT FROM (b.ip_start, b.ip_end, b.country, b.province, b.city)
)
SELECT l.*, CASE WHEN g.ip_start IS NULL THEN 'bad'
                 WHEN s.ip_start IS NOT NULL THEN 'overlap' ELSE 'ok' END AS status
FROM lines l
LEFT JOIN good g ON (l.ip_start, l.ip_end, l.country, l.province, l.city)
                    IS NOT DISTINCT FROM (g.ip_start, g.ip_end, g.country, g.province, g.city)
LEFT JOIN shared s ON (l.ip_start, l.ip_end, l.country, l.province, l.city)
                      IS NOT DISTINCT FROM (s.ip_start, s.ip_end, s.country, s.province, s.city)
"""
