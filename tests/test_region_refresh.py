"""A newer range file changes exactly the events whose place it moves."""

import random

import pytest

from tests import brute_force as bf
from trackwash.operators.region import RegionLookup, changed_ranges, usable_ranges
from trackwash.plans import region_refresh
from trackwash.plans.cleanse import cleanse
from trackwash.plans.common import Inputs
from trackwash.plans.tables import CLEAN_KEY, merge_clean_events
from trackwash.session import new_work_dir

RANGES = "ip_start long, ip_end long, country string, province string, city string"


def _random_ranges(rng):
    at, lines = rng.randrange(5), []
    while at < 400:
        end = at + rng.choice([0, 3, 20, 90])
        lines.append((at * 997, end * 997 + 996, rng.choice("AB"), rng.choice(["p", ""]), rng.choice(["c", None])))
        at = end + 1 + rng.choice([0, 0, 5])
    return lines


def test_changed_ranges_hold_exactly_the_moved_addresses(spark):
    rng = random.Random(4)
    for _ in range(3):
        old, new = _random_ranges(rng), _random_ranges(rng)
        changed = changed_ranges(*(spark.createDataFrame(lines, RANGES) for lines in (old, new)), shift=12).collect()
        before, after = bf.Ranges(old), bf.Ranges(new)
        for n in [*range(0, 500_000, 331), *(x + d for line in old + new for x in line[:2] for d in (-1, 0, 1) if x + d >= 0)]:
            ip = ".".join(str(n >> s & 255) for s in (24, 16, 8, 0))
            found = [tuple(r)[2:] for r in changed if r.ip_start <= n <= r.ip_end]
            assert found == ([after.place(ip)] if before.place(ip) != after.place(ip) else [])


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_a_refreshed_table_equals_one_loaded_with_the_new_file(spark, data_root, name):
    inputs, work = Inputs(spark, f"{data_root}/{name}"), new_work_dir(spark, "test_refresh")
    new_lines = inputs.tables["ip_ranges_next"]
    events = inputs.app_accepted()
    for table, ranges in (("old", inputs.tables.ip_ranges), ("new", new_lines)):
        merge_clean_events(spark, f"{work}/{table}", cleanse(events, RegionLookup(usable_ranges(ranges)), keep=CLEAN_KEY))
    stored, fresh = (spark.read.parquet(f"{work}/{table}") for table in ("old", "new"))
    old = usable_ranges(inputs.tables.ip_ranges)
    refresh = region_refresh.refresh_regions(stored, old, new_lines, f"{work}/first")

    def rows(table):
        return {(r.kpart, r.offset): r.asDict() for r in table.collect()}

    assert rows(refresh.table) == rows(fresh)
    before, after = rows(stored), rows(fresh)
    moved = {key for key in before if any(before[key][c] != after[key][c] for c in ("country", "province", "city"))}
    report = region_refresh.change_report(refresh.changes).collect()
    assert {(r.kpart, r.msg_pos) for r in report} == moved and len(report) == len(moved) > 0
    for r in report:
        assert tuple(r)[3:] == tuple(t[r.kpart, r.msg_pos][c] for t in (before, after) for c in ("country", "province", "city"))
    again = region_refresh.refresh_regions(refresh.table, old, new_lines, f"{work}/second")
    assert again.changes.count() == 0 and rows(again.table) == rows(fresh)
    assert refresh.rejected.where("status = 'ok'").count() == 0 < refresh.rejected.count()
