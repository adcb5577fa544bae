"""Page path and query parameters of a tracked page."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Query parameters the tracking jobs read from a page address.
PATH_PARAMETERS = ("channel", "_imei", "ver", "tid")

_SCHEME_AND_HOST = r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*"


def url_path(pg: Column) -> Column:
    """Path of a full URL (after the host, before '?') or of a relative page text (before '?')."""
    without_host = F.when(
        pg.rlike(_SCHEME_AND_HOST), F.regexp_replace(pg, _SCHEME_AND_HOST, "")
    ).otherwise(pg)
    return F.substring_index(without_host, "?", 1)


def query_parameter(pg: Column, name: str) -> Column:
    """Literal value of the first ``name=`` parameter after '?', NULL when absent."""
    query = F.when(F.instr(pg, "?") > 0, F.substr(pg, F.instr(pg, "?") + 1))
    pattern = r"(?:^|&)" + name.replace(".", r"\.") + r"=([^&]*)"
    return F.when(query.rlike(pattern), F.regexp_extract(query, pattern, 1))


def url_parts(pg: Column) -> dict[str, Column]:
    """``itf`` (the path) and the channel, _imei, ver and tid parameters."""
    out = {"itf": url_path(pg)}
    for name in PATH_PARAMETERS:
        out[name] = query_parameter(pg, name)
    return out
