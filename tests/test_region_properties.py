"""Property test: the bucketed range join equals a brute-force lookup."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests import brute_force as bf
from trackwash.operators.region import RegionLookup, usable_ranges, validate_ranges

SCHEMA = "ip_start bigint, ip_end bigint, country string, province string, city string"
# Addresses near bucket edges (multiples of 65536) exercise ranges that straddle buckets.
EDGE = st.sampled_from([0, 65535, 65536, 131071, 131072, 4294967295, 16777216, 16842751])
ADDRESS = st.one_of(EDGE, st.integers(0, 300_000), st.integers(0, 4294967295))


def ip_text(n):
    return ".".join(str((n >> s) & 255) for s in (24, 16, 8, 0))


@st.composite
def range_table(draw):
    lines = []
    for i in range(draw(st.integers(0, 12))):
        a, b = draw(ADDRESS), draw(st.integers(0, 200_000))
        lines.append((a, min(a + b, 4294967295), f"C{i}", None if i % 5 == 0 else f"P{i}", f"T{i}"))
    if draw(st.booleans()):
        lines.append((500, 100, "REVERSED", None, None))
    if lines and draw(st.booleans()):
        lines.append(lines[0])
    return lines


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=range_table(), addresses=st.lists(ADDRESS, max_size=15))
def test_bucketed_lookup_equals_brute_force(spark, lines, addresses):
    ranges = spark.createDataFrame(lines, SCHEMA)
    status = {tuple(r[:5]): r.status for r in validate_ranges(ranges).collect()}
    assert status == bf.range_status(lines)
    texts = [ip_text(a) for a in addresses] + ["n/a", None]
    events = spark.createDataFrame([(t,) for t in texts], "ip string")
    model = bf.Ranges(lines)
    want = sorted((t or "", *[x or "" for x in model.place(t)]) for t in texts)
    for limit in (2_000_000, 0):  # broadcast join, then the shuffle join over distinct addresses
        lookup = RegionLookup(usable_ranges(ranges), broadcast_rows=limit)
        got = sorted(
            (r.ip or "", r.country, r.province or "", r.city or "")
            for r in lookup.lookup(events, "ip").collect()
        )
        assert lookup.broadcastable == (limit > 0)
        assert got == want
