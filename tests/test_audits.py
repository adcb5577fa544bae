"""Retention, session lengths and offset gaps against plain Python over the same rows."""

import datetime as dt
from collections import defaultdict
from statistics import median

import pytest
from pyspark.sql import functions as F

from trackwash.plans import audits
from trackwash.plans.cleanse import cleansed_distinct
from trackwash.plans.common import Inputs

LOCAL = dt.timezone(dt.timedelta(hours=8))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def events(spark, folder):
    """(uid, instant in ms, kpart, offset, country) of events with a user and a time before the year 10000."""
    rows = cleansed_distinct(Inputs(spark, folder), ["uid", "server_time", "country", "year"]).collect()
    return [
        (r.uid, r.server_time * (1000 if len(str(r.server_time)) == 10 else 1), r.kpart, r.offset, r.country)
        for r in rows if r.uid is not None and (r.server_time or 0) > 0 and r.year is not None
    ]


def local_date(ms):
    return dt.datetime.fromtimestamp(ms / 1000, LOCAL).date()


@pytest.mark.parametrize("block", [7, audits.OFFSETS_PER_BLOCK])
def test_offset_gaps(spark, folder, block):
    messages = spark.read.parquet(f"{folder}/messages.parquet").where(F.col("pos") % 5 != 3)
    logs = defaultdict(set)
    for m in messages.select("topic", "kpart", "pos").collect():
        logs[m.topic, m.kpart].add(m.pos)
    want = set()
    for log, found in logs.items():
        found = sorted(found)
        want |= {(*log, a + 1, b - 1, b - a - 1) for a, b in zip(found, found[1:]) if b > a + 1}
    got = [tuple(r)[:5] for r in audits.offset_gaps(messages, block).collect()]
    assert want and len(got) == len(set(got)) and set(got) == want


def test_retention_cohorts(spark, folder, events):
    days = defaultdict(set)
    for uid, ms, *_ in events:
        days[uid].add(local_date(ms))
    users, sizes = defaultdict(int), defaultdict(int)
    for seen in days.values():
        sizes[min(seen)] += 1
        for day in seen:
            users[min(seen), (day - min(seen)).days] += 1
    want = {(f"{c:%Y%m%d}", n, k, sizes[c], k / sizes[c]) for (c, n), k in users.items()}
    assert {tuple(r) for r in audits.retention_cohorts_job(spark, folder).collect()} == want


def test_session_summary_by_country(spark, folder, events):
    by_user, lengths = defaultdict(list), defaultdict(list)
    for uid, *event in events:
        by_user[uid].append(tuple(event))
    for found in by_user.values():
        found.sort(key=lambda e: e[:3])
        start = last = found[0]
        for event in [*found[1:], None]:
            if event is None or event[0] - last[0] > 30 * 60 * 1000:
                lengths[start[3], f"{local_date(start[0]):%Y%m%d}"].append(last[0] - start[0])
                start = event
            last = event
    want = {(*key, len(v), median(v) / 1000) for key, v in lengths.items()}
    assert {tuple(r) for r in audits.session_summary_by_country_job(spark, folder).collect()} == want


def test_exact_medians_with_null_keys(spark):
    rows = spark.createDataFrame([(None, 1), (None, 50), ("a", 7), ("a", 7), ("a", 90)], "k string, v long")
    assert {tuple(r) for r in audits.exact_medians(rows, ["k"], "v", 10).collect()} == {(None, 2, 25.5), ("a", 3, 7.0)}
