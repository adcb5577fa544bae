from collections import Counter
import datetime as dt


def norm(v):
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc)
        return v.replace(tzinfo=None)
    return v


def bag(rows, columns):
    """Multiset of normalised tuples from Spark Rows or dicts."""
    out = Counter()
    for r in rows:
        d = r.asDict() if hasattr(r, "asDict") else r
        out[tuple(norm(d[c]) for c in columns)] += 1
    return out


def diff(a, b, limit=5):
    return {"missing": list((a - b).items())[:limit], "extra": list((b - a).items())[:limit]}
