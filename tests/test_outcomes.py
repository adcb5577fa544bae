"""Payment attribution and experiment outcomes against row-at-a-time models."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tests import brute_force as bf
from trackwash.plans import outcomes

EPOCH = dt.datetime(1970, 1, 1)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def first_copies(spark, folder):
    """``((ingest_time, kpart, pos), row)`` of the first copy of every decoded event."""
    found = {}
    for m in spark.read.parquet(f"{folder}/messages.parquet").collect():
        if m.topic == "app_track" and m.value:
            reason, _, row = bf.decode(m.value)
            if reason is None:
                key = (m.ingest_time, m.kpart, m.pos)
                event = row["eid"] or key[1:]
                if event not in found or key < found[event][0]:
                    found[event] = (key, row)
    return list(found.values())


def _instant(server_time):
    ms = bf.millis(server_time)
    return ms if server_time > 0 and ms <= 253_402_300_799_999 else None


def _channel(pg):
    query = (pg or "").partition("?")[2]
    return next((p[8:] for p in query.split("&") if p.startswith("channel=")), None)


def test_payments_go_to_the_latest_earlier_channel(spark, folder, first_copies):
    rows = [(k, r, _instant(r["server_time"])) for k, r in first_copies if r["clt"]]
    touches = {}
    for (_, kpart, pos), r, ms in rows:
        if r["uid"] is not None and ms is not None and _channel(r["pg"]):
            touches.setdefault(r["uid"], []).append((ms, kpart, pos, _channel(r["pg"])))
    expected = {}
    for (_, kpart, pos), r, ms in rows:
        if r["paid"]:
            earlier = [t for t in touches.get(r["uid"], []) if ms is not None and t[0] < ms]
            touch = max(earlier) if earlier else (None,) * 4
            expected[kpart, pos] = (r["uid"], r["amount"], ms, touch[3], touch[0])
    got = outcomes.payment_attribution_job(spark, folder).withColumns({c: F.unix_millis(c) for c in ("paid_at", "touched_at")})
    assert {tuple(r)[:2]: tuple(r)[2:] for r in got.collect()} == expected and expected


def test_touches_are_carried_over_blocks_of_any_length(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice(["a", "a", "a", "b", None]), rng.choice([None, *range(60)]), rng.random() < 0.3) for i in range(400)]
    table = spark.createDataFrame(rows, "id int, user string, at long, wanted boolean").repartition(4)
    touch = F.when(~F.col("wanted") & F.col("user").isNotNull() & F.col("at").isNotNull(), F.struct("at", "id"))
    for block in (1, 7, 1000):
        got = {r.id: r.touch and tuple(r.touch) for r in outcomes.latest_before(table, "user", "at", F.col("wanted"), touch, block).collect()}
        for i, user, at, wanted in rows:
            if wanted:
                before = [(a, j) for j, u, a, w in rows if not w and None not in (user, at, a) and u == user and a < at]
                assert got[i] == max(before, default=None)
        assert len(got) == sum(w for *_, w in rows)


def test_experiment_users_stay_with_their_first_value(spark, folder, first_copies):
    users = {}
    for key, r in sorted(first_copies, key=lambda x: x[0]):
        for experiment, val in bf.ab_map(r["ab"]).items() if r["uid"] is not None else ():
            user = users.setdefault((experiment, r["uid"]), {"val": val, "paid": False, "revenue": 0.0})
            user["paid"] |= r["paid"]
            user["revenue"] += r["amount"] if r["paid"] else 0.0
    expected = {}
    for (experiment, _), user in users.items():
        total = expected.setdefault((experiment, user["val"]), [0, 0, 0.0])
        total[0] += 1
        total[1] += user["paid"]
        total[2] += user["revenue"]
    got = {(r.experiment, r.val): r for r in outcomes.ab_experiment_outcome_job(spark, folder).collect()}
    assert set(got) == set(expected) and expected
    for key, (n, payers, revenue) in expected.items():
        assert (got[key].users, got[key].payers, got[key].conversion) == (n, payers, payers / n)
        assert got[key].revenue == pytest.approx(revenue)
