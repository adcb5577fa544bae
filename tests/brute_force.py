"""A row-at-a-time Python model of the cleansing semantics, for comparison.

It is written independently of the Spark code: JSON goes through
``json.loads``, numbers through ``decimal``, times through ``datetime``, and
range lookups through a sorted list.  Tests run it over the same tables and
compare multisets of rows.
"""

from __future__ import annotations

import bisect
import datetime as dt
import json
import math
import re
from decimal import Decimal, InvalidOperation

LONG_KEYS = ["dur", "eid", "et", "lt", "server_time", "vt"]
CHECK_ORDER = LONG_KEYS + ["gender", "paid", "amount"]
STRING_KEYS = (
    "tz isp uuid ssid mac sc uid itemid imeis act osv pos model idfv api dname net blk ab su ac "
    "prd os ip idfa dssid mfrs clt kv an lty av pg andid sty request_method ua"
).split()
META = ["pos", "line_number", "file_name", "host"]
EXT = ["label", "schema", "reserved"]
TZ8 = dt.timezone(dt.timedelta(hours=8))
NUM = re.compile(r"-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?")
IPV4 = re.compile(r"[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}")
MAX_IP = 4294967295


class Reject(Exception):
    pass


def compact(v):
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return compact(v)


def to_whole(v, lo=-(2**63), hi=2**63 - 1):
    """Lenient whole number; raises Reject when not convertible."""
    if isinstance(v, bool):
        raise Reject
    if isinstance(v, int):
        n = v
    elif isinstance(v, float):
        if not math.isfinite(v):
            raise Reject
        n = int(v)
    elif isinstance(v, str) and NUM.fullmatch(v):
        try:
            n = int(Decimal(v))
        except InvalidOperation:
            raise Reject
    else:
        raise Reject
    if not lo <= n <= hi:
        raise Reject
    return n


def to_double(v):
    if isinstance(v, bool):
        raise Reject
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str) and NUM.fullmatch(v):
        return float(v)
    raise Reject


def to_bool(v):
    if v is True or v == "true":
        return True
    if v is False or v == "false":
        return False
    raise Reject


def parse_object(value):
    """('ok', dict) | ('not_json', None) | ('not_object', None)."""
    try:
        obj = json.loads(value)
    except (ValueError, TypeError):
        return "not_json", None
    if not isinstance(obj, dict):
        return "not_object", None
    return "ok", obj


def children(parent, names):
    if parent is None:
        return None
    if isinstance(parent, str):
        try:
            parent = json.loads(parent)
        except ValueError:
            return {n: None for n in names}
    if not isinstance(parent, dict):
        return {n: None for n in names}
    return {n: as_text(parent.get(n)) for n in names}


def decode(value):
    """(reason, field, row) for one admitted payload."""
    state, obj = parse_object(value)
    if state != "ok":
        return state, None, None
    row = {}
    for key in CHECK_ORDER:
        v = obj.get(key)
        try:
            if key in LONG_KEYS:
                row[key] = 0 if v is None else to_whole(v)
            elif key == "gender":
                row[key] = 0 if v is None else to_whole(v, -(2**31), 2**31 - 1)
            elif key == "paid":
                row[key] = False if v is None else to_bool(v)
            else:
                row[key] = 0.0 if v is None else to_double(v)
        except Reject:
            return "bad_type", key, None
    for key in STRING_KEYS:
        row[key] = as_text(obj.get(key))
    for parent, names in (("meta", META), ("ext", EXT)):
        kids = children(obj.get(parent), names)
        for n in names:
            row[f"{parent}__{n}"] = None if kids is None else kids[n]
    return None, None, row


def ip_number(ip):
    if ip is None or not IPV4.fullmatch(ip):
        return None
    parts = [int(p) for p in ip.split(".")]
    if any(p > 255 for p in parts):
        return None
    a, b, c, d = parts
    return a * 16777216 + b * 65536 + c * 256 + d


def range_status(lines):
    """{line: status} over distinct range lines (5-tuples)."""
    status = {}
    good = []
    for ln in set(lines):
        s, e = ln[0], ln[1]
        if s is None or e is None or s > e or s < 0 or e < 0 or s > MAX_IP or e > MAX_IP:
            status[ln] = "bad"
        else:
            good.append(ln)
    good.sort(key=lambda ln: (ln[0], ln[1]))
    flagged = set()
    max_end, max_idx = None, None
    for i, ln in enumerate(good):
        if max_end is not None and max_end >= ln[0]:
            flagged.add(i)
            flagged.update(j for j in range(i) if good[j][1] >= ln[0])
        if max_end is None or ln[1] > max_end:
            max_end, max_idx = ln[1], i
    for i, ln in enumerate(good):
        status[ln] = "overlap" if i in flagged else "ok"
    return status


class Ranges:
    def __init__(self, lines):
        ok = sorted((ln for ln, st in range_status(lines).items() if st == "ok"), key=lambda x: x[0])
        self.starts = [ln[0] for ln in ok]
        self.lines = ok

    def place(self, ip):
        n = ip_number(ip)
        if n is not None:
            i = bisect.bisect_right(self.starts, n) - 1
            if i >= 0 and self.lines[i][0] <= n <= self.lines[i][1]:
                return self.lines[i][2:]
        return ("unknown", "unknown", "unknown")


def millis(epoch):
    return epoch * 1000 if len(str(epoch)) == 10 else epoch


def parts(ms):
    t = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(milliseconds=ms)
    t = t.astimezone(TZ8)
    return t.year, t.month, t.day, t.hour, t.minute


def event_time(ms):
    t = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(milliseconds=ms)
    return t.astimezone(TZ8).strftime("%Y-%m-%d %H:%M:%S")


def ab_map(text):
    if text is None:
        return {}
    try:
        obj = json.loads(text)
    except ValueError:
        return {}
    if not isinstance(obj, dict):
        return {}
    out = {}
    for k, entry in obj.items():
        if isinstance(entry, dict) and entry.get("val") is not None:
            v = entry["val"]
            out[k] = v if isinstance(v, str) else compact(v)
    return out


def url(pg):
    if pg is None:
        return dict.fromkeys(["itf", "channel", "_imei", "ver", "tid"])
    m = re.match(r"[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*", pg)
    rest = pg[m.end():] if m else pg
    itf = rest.split("?", 1)[0]
    query = pg.split("?", 1)[1] if "?" in pg else None
    out = {"itf": itf}
    for name in ["channel", "_imei", "ver", "tid"]:
        val = None
        if query is not None:
            for item in query.split("&"):
                if item.startswith(name + "="):
                    val = item[len(name) + 1:]
                    break
        out[name] = val
    return out


def whole_or_none(text):
    try:
        return to_whole(text)
    except Reject:
        return None


def gender_label(g):
    return None if g is None else {0: "女", 1: "男"}.get(g, "ukn")


def cleanse(row, ranges):
    """The 59 cleansed values of an accepted decoded row, or None when dropped."""
    if row["clt"] is None or row["clt"] == "":
        return None
    country, province, city = ranges.place(row["ip"])
    y, mo, d, h, mi = parts(millis(row["server_time"]))
    out = dict(row)
    out.update(
        event_time=event_time(row["et"]), ab=ab_map(row["ab"]),
        ext_label=row["ext__label"], ext_schema=row["ext__schema"], ext_reserved=row["ext__reserved"],
        meta_file_name=row["meta__file_name"], meta_host=row["meta__host"],
        meta_pos=whole_or_none(row["meta__pos"]), meta_line_number=whole_or_none(row["meta__line_number"]),
        country=country, province=province, city=city, year=y, month=mo, day=d, hour=h, minute=mi,
    )
    return out


def json_type(v):
    if isinstance(v, str):
        return "string"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, float)):
        return "number"
    if isinstance(v, dict):
        return "object"
    return "array"


def value_text(v):
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, int):
        return str(v)
    if isinstance(v, float):
        return repr(v)
    return compact(v)


def _object(v):
    if isinstance(v, str):
        try:
            v = json.loads(v)
        except ValueError:
            return None
    return v if isinstance(v, dict) else None


def enrich(obj, ranges, steps=("hoist_ab", "time_parts", "region", "flatten")):
    """The schemaless steps applied in order to a parsed JSON object (a copy is changed)."""
    obj = dict(obj)
    if "hoist_ab" in steps:
        ab = _object(obj.get("ab"))
        lifted = {}
        for k, e in (ab or {}).items():
            if isinstance(e, dict) and e.get("val") is not None:
                lifted[k] = value_text(e["val"])
        if lifted:
            obj.pop("ab", None)
            for k, v in lifted.items():
                obj.pop(k, None)
                obj[k] = v
    if "time_parts" in steps:
        st = obj.get("server_time")
        text = None
        if isinstance(st, int) and not isinstance(st, bool):
            text = str(st)
        elif isinstance(st, str) and re.fullmatch(r"[0-9]+", st):
            text = st
        if text is not None and -(2**63) <= int(text) < 2**63:
            n = int(text)
            y, mo, d, h, mi = parts(n * 1000 if len(text) == 10 else n)
            for k, v in zip(["year", "month", "day", "hour", "minute"], [y, mo, d, h, mi]):
                obj.pop(k, None)
                obj[k] = v
    if "region" in steps:
        ip = obj.get("ip")
        for k in ["cip", "country", "province", "city"]:
            obj.pop(k, None)
        if ip is not None:
            obj["cip"] = ip
        for k, v in zip(["country", "province", "city"], ranges.place(as_text(ip))):
            if v is not None:
                obj[k] = v
    if "flatten" in steps:
        added = {}
        for parent in ("ext", "meta"):
            p = _object(obj.get(parent))
            for k, v in (p or {}).items():
                key = f"{parent}_{k}"
                if key in ("meta_pos", "meta_line_number"):
                    text = as_text(v)
                    if text is None or not re.fullmatch(r"-?[0-9]+", text):
                        continue
                    v = int(text)
                added[key] = v
        obj.pop("ext", None)
        obj.pop("meta", None)
        for k, v in added.items():
            obj.pop(k, None)
            obj[k] = v
    return obj


def record_rows(key, obj):
    return [
        {"kpart": key[0], "pos": key[1], "field": k, "json_type": json_type(v), "value": value_text(v)}
        for k, v in obj.items()
        if v is not None
    ]
