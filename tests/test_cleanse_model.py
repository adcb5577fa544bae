"""Decode, quarantine and cleanse jobs against the row-at-a-time model."""

import pytest

from tests import brute_force as bf
from tests.helpers import bag, diff
from trackwash.plans import cleanse as C
from trackwash.plans import functions_jobs as FJ

@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"



@pytest.fixture(scope="module")
def model(spark, folder):
    msgs = spark.read.parquet(f"{folder}/messages.parquet").collect()
    ranges = bf.Ranges([tuple(r) for r in spark.read.parquet(f"{folder}/ip_ranges.parquet").collect()])
    admitted = [m for m in msgs if m.topic == "app_track" and m.value]
    decoded, rejects = [], []
    for m in admitted:
        reason, field, row = bf.decode(m.value)
        if reason:
            rejects.append({"kpart": m.kpart, "pos": m.pos, "value": m.value, "reason": reason, "field": field})
        else:
            decoded.append((m, row))
    return {"msgs": msgs, "admitted": admitted, "decoded": decoded, "rejects": rejects, "ranges": ranges}


def test_admit_counts(spark, folder, model):
    got = FJ.admit_messages_job(spark, folder)
    assert got.count() == len(model["admitted"])


def test_quarantine_matches_model(spark, folder, model):
    cols = ["kpart", "pos", "value", "reason", "field"]
    got = bag(C.quarantine_rejects_job(spark, folder).collect(), cols)
    want = bag(model["rejects"], cols)
    assert got == want, diff(want, got)


def test_decode_events_matches_model(spark, folder, model):
    cols = ["kpart", "msg_pos", "pos", "dur", "eid", "et", "server_time", "gender", "paid", "amount", "clt", "ip",
            "ab", "kv", "meta__pos", "meta__host", "ext__label", "ext__reserved", "dname", "ua"]
    seen = {}
    for m, row in model["decoded"]:
        seen[(m.kpart, m.pos)] = {**row, "kpart": m.kpart, "msg_pos": m.pos}
    want = bag(seen.values(), cols)
    got = bag(C.decode_events_job(spark, folder).collect(), cols)
    assert got == want, diff(want, got)


def test_cleanse_events_matches_model(spark, folder, model):
    got_df = C.cleanse_events_job(spark, folder)
    assert got_df.columns == C.CLEANSED_COLUMNS
    want_rows = [c for c in (bf.cleanse(row, model["ranges"]) for _, row in model["decoded"]) if c]
    got = bag(got_df.collect(), C.CLEANSED_COLUMNS)
    want = bag(want_rows, C.CLEANSED_COLUMNS)
    assert got == want, diff(want, got)


def test_ip_region_lookup_matches_model(spark, folder, model):
    ips = {row["ip"] for _, row in model["decoded"]}
    want = bag(
        [dict(zip(["ip", "country", "province", "city"], (ip, *model["ranges"].place(ip)))) for ip in ips],
        ["ip", "country", "province", "city"],
    )
    got = bag(FJ.ip_region_lookup_job(spark, folder).collect(), ["ip", "country", "province", "city"])
    assert got == want, diff(want, got)


def test_ip_range_load_matches_model(spark, folder):
    lines = [tuple(r) for r in spark.read.parquet(f"{folder}/ip_ranges.parquet").collect()]
    status = bf.range_status(lines)
    cols = ["ip_start", "ip_end", "country", "province", "city", "status"]
    want = bag([dict(zip(cols, (*ln, st))) for ln, st in status.items()], cols)
    got = bag(FJ.ip_range_load_job(spark, folder).collect(), cols)
    assert got == want, diff(want, got)
    assert sum(1 for s in status.values() if s == "overlap") >= 2


def test_url_parts_match_model(spark, folder, model):
    pgs = {row["pg"] for _, row in model["decoded"]}
    cols = ["pg", "itf", "channel", "_imei", "ver", "tid"]
    want = bag([{"pg": p, **bf.url(p)} for p in pgs], cols)
    got = bag(FJ.url_path_parts_job(spark, folder).collect(), cols)
    assert got == want, diff(want, got)


def test_ab_assignments_match_model(spark, folder, model):
    seen = {(m.kpart, m.pos): row["ab"] for m, row in model["decoded"]}
    want = bag(
        [{"kpart": k[0], "pos": k[1], "experiment": e, "val": v}
         for k, ab in seen.items() for e, v in bf.ab_map(ab).items()],
        ["kpart", "pos", "experiment", "val"],
    )
    got = bag(FJ.ab_assignments_job(spark, folder).collect(), ["kpart", "pos", "experiment", "val"])
    assert got == want, diff(want, got)
