"""Reports over cleansed events against brute-force Python over the model's rows."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

from tests import brute_force as bf
from tests.helpers import bag, diff
from trackwash.plans import identity, reports as RP

@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def model(spark, folder):
    msgs = spark.read.parquet(f"{folder}/messages.parquet").collect()
    ranges = bf.Ranges([tuple(r) for r in spark.read.parquet(f"{folder}/ip_ranges.parquet").collect()])
    distinct, cleansed, all_msgs = {}, {}, {}
    for m in msgs:
        all_msgs[(m.topic, m.kpart, m.pos)] = m
        if m.topic != "app_track" or not m.value:
            continue
        reason, _, row = bf.decode(m.value)
        if reason:
            continue
        row = {**row, "kpart": m.kpart, "offset": m.pos, "ingest_time": m.ingest_time}
        distinct[(m.kpart, m.pos)] = row
        c = bf.cleanse(row, ranges)
        if c:
            cleansed[(m.kpart, m.pos)] = {**c, "kpart": m.kpart, "offset": m.pos}
    return {"distinct": distinct, "cleansed": cleansed, "messages": all_msgs}


def day(c):
    return f"{c['year']:04d}{c['month']:02d}{c['day']:02d}"


def test_events_by_region_hour(spark, folder, model):
    groups = defaultdict(list)
    for c in model["cleansed"].values():
        groups[(c["country"], c["year"], c["month"], c["day"], c["hour"])].append(c["uid"])
    cols = ["country", "year", "month", "day", "hour", "events", "users"]
    want = bag([dict(zip(cols, (*k, len(v), len({u for u in v if u is not None})))) for k, v in groups.items()], cols)
    got = bag(RP.events_by_region_hour_job(spark, folder).collect(), cols)
    assert got == want, diff(want, got)


def test_daily_active_users_and_unknown_rate(spark, folder, model):
    users, devices, events, unknown = defaultdict(set), defaultdict(set), Counter(), Counter()
    for c in model["cleansed"].values():
        d = day(c)
        if c["uid"] is not None:
            users[d].add(c["uid"])
        devices[d].add(c["clt"])
        events[d] += 1
        unknown[d] += c["country"] == "unknown"
    got = {r.dt: (r.users, r.devices) for r in RP.daily_active_users_job(spark, folder).collect()}
    assert got == {d: (len(users[d]), len(devices[d])) for d in events}
    got = {r.dt: (r.events, r.unknown_events, r.unknown_share) for r in RP.unknown_region_rate_job(spark, folder).collect()}
    assert got == {d: (events[d], unknown[d], unknown[d] / events[d]) for d in events}
    approx = {r.dt: r.users_approx for r in RP.approx_daily_active_users_job(spark, folder).collect()}
    assert set(approx) == set(events)
    for d, v in approx.items():
        assert abs(v - len(users[d])) <= 0.05 * len(users[d])


def test_dedupe_events_by_eid(spark, folder, model):
    by_eid = defaultdict(list)
    for r in model["distinct"].values():
        if r["eid"] != 0:
            by_eid[r["eid"]].append(r)
    want = {}
    for eid, rows in by_eid.items():
        first = min(rows, key=lambda r: (r["ingest_time"], r["kpart"], r["offset"]))
        want[eid] = (first["kpart"], first["offset"], len(rows))
    got = {r.eid: (r.kpart, r.pos, r.copies) for r in RP.dedupe_events_by_eid_job(spark, folder).collect()}
    assert got == want
    assert any(v[2] > 1 for v in want.values())


def test_ab_reports(spark, folder, model):
    exposure, users, variants = Counter(), defaultdict(set), defaultdict(set)
    for r in model["distinct"].values():
        for e, v in bf.ab_map(r["ab"]).items():
            exposure[(e, v)] += 1
            if r["uid"] is not None:
                users[(e, v)].add(r["uid"])
                variants[(r["uid"], e)].add(v)
    got = {(r.experiment, r.val): (r.messages, r.users) for r in RP.ab_exposure_counts_job(spark, folder).collect()}
    assert got == {k: (n, len(users[k])) for k, n in exposure.items()}
    want = {k: (len(v), ",".join(sorted(v))) for k, v in variants.items() if len(v) > 1}
    got = {(r.uid, r.experiment): (r.n_variants, r.variants) for r in RP.ab_variant_conflicts_job(spark, folder).collect()}
    assert got == want and want


def test_late_arrival_report(spark, folder, model):
    agg = defaultdict(list)
    for r in model["distinct"].values():
        if r["server_time"] > 0:
            received = bf.millis(r["server_time"]) / 1000.0
            ingest = r["ingest_time"].replace(tzinfo=UTC) if r["ingest_time"].tzinfo is None else r["ingest_time"]
            lag = (ingest - dt.datetime(1970, 1, 1, tzinfo=UTC)).total_seconds() - received
            d = ingest.astimezone(bf.TZ8).strftime("%Y%m%d")
            agg[d].append(lag)
    got = {r.dt: (r.messages, r.late, r.early, r.max_lag_seconds) for r in RP.late_arrival_report_job(spark, folder).collect()}
    assert set(got) == set(agg)
    for d, lags in agg.items():
        n, late, early, mx = got[d]
        assert (n, late, early) == (len(lags), sum(x > 3600 for x in lags), sum(x < 0 for x in lags))
        assert abs(mx - max(lags)) < 1e-3


def test_top_users_keeps_ties(spark, folder, model):
    counts = Counter()
    for (topic, _, _), m in model["messages"].items():
        if topic in ("app_track", "web_track") and m.value:
            state, obj = bf.parse_object(m.value)
            if state == "ok" and isinstance(obj.get("uid"), str):
                counts[obj["uid"]] += 1
    rank = {u: 1 + sum(1 for c in counts.values() if c > n) for u, n in counts.items()}
    want = {u: (counts[u], r) for u, r in rank.items() if r <= 10}
    got = {r.uid: (r.messages, r.rank) for r in RP.top_users_by_messages_job(spark, folder).collect()}
    assert got == want


def test_top_pages_per_day(spark, folder, model):
    views = defaultdict(Counter)
    for c in model["cleansed"].values():
        page = bf.url(c["pg"])["itf"]
        if page is not None:
            views[day(c)][page] += 1
    want = {}
    for d, pages in views.items():
        for p, n in pages.items():
            r = 1 + sum(1 for m in pages.values() if m > n)
            if r <= 5:
                want[(d, p)] = (n, r)
    got = {(r.dt, r.page): (r.views, r.rank) for r in RP.top_pages_per_day_job(spark, folder).collect()}
    assert got == want


def test_user_sessions(spark, folder, model):
    per_user = defaultdict(list)
    for c in model["cleansed"].values():
        if c["uid"] is not None and c["server_time"] > 0:
            per_user[c["uid"]].append(bf.millis(c["server_time"]))
    want = Counter()
    for u, times in per_user.items():
        times.sort()
        start = prev = times[0]
        n = 0
        for t in times:
            if t - prev > 30 * 60 * 1000:
                want[(u, start, prev, n)] += 1
                start, n = t, 0
            prev = t
            n += 1
        want[(u, start, prev, n)] += 1
    epoch = dt.datetime(1970, 1, 1, tzinfo=UTC)

    def ms(ts):
        ts = ts.replace(tzinfo=UTC) if ts.tzinfo is None else ts
        return round((ts - epoch).total_seconds() * 1000)

    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    try:
        rows = RP.user_sessions_job(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    got = Counter((r.uid, ms(r.session_start), ms(r.session_end), r.events) for r in rows)
    assert got == want


def test_identity_clusters(spark, folder, model):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in model["distinct"].values():
        if r["uid"] is not None and r["clt"]:
            a, b = find(("u", r["uid"])), find(("c", r["clt"]))
            if a != b:
                parent[a] = b
    comps = defaultdict(list)
    for node in list(parent):
        comps[find(node)].append(node)
    want = {}
    for nodes in comps.values():
        uids = sorted(n[1] for n in nodes if n[0] == "u")
        clts = [n for n in nodes if n[0] == "c"]
        for u in uids:
            want[u] = (uids[0], len(uids), len(clts))
    got = {r.uid: (r.cluster_id, r.users, r.devices) for r in identity.device_identity_clusters_job(spark, folder).collect()}
    assert got == want


def test_percentiles_within_rank_tolerance(spark, folder, model):
    durs = defaultdict(list)
    for c in model["cleansed"].values():
        if c["dur"] > 0:
            durs[c["act"]].append(c["dur"])
    for r in RP.approx_dur_percentiles_job(spark, folder).collect():
        vals = sorted(durs[r.act])
        n = len(vals)
        assert r.n == n
        for q, got in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            lo = sum(1 for v in vals if v < got)
            hi = sum(1 for v in vals if v <= got)
            assert got in vals
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_field_profiles(spark, folder, model):
    records = {}
    for (topic, k, p), m in model["messages"].items():
        if topic == "app_track" and m.value:
            state, obj = bf.parse_object(m.value)
            if state == "ok":
                records[(k, p)] = (obj, m.ingest_time)
    got = {r.key_name: (r.total, r.absent, r.json_null, r.empty) for r in RP.field_null_rates_job(spark, folder).collect()}
    assert len(got) == 45
    for key in ["clt", "ip", "meta", "dur", "ab"]:
        objs = [o for o, _ in records.values()]
        want = (len(objs), sum(key not in o for o in objs), sum(key in o and o[key] is None for o in objs),
                sum(o.get(key) == "" for o in objs))
        assert got[key] == want, key
    extra = {r.key_name: r.messages for r in RP.undeclared_key_report_job(spark, folder).collect()}
    declared = set(bf.LONG_KEYS + bf.STRING_KEYS + ["meta", "ext"])
    want = Counter(k for o, _ in records.values() for k in o if k not in declared)
    assert extra == dict(want)
