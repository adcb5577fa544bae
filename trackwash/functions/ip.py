"""IPv4 text to its 32-bit number."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly four groups of one to three ASCII digits joined by single dots.
IPV4_TEXT = r"^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\z"

MAX_IPV4 = 4294967295


def ip_to_number(ip: Column) -> Column:
    """``a.b.c.d`` to ``a*2^24 + b*2^16 + c*2^8 + d``; NULL unless strict IPv4 with octets 0-255."""
    parts = F.split(ip, r"\.")
    octets = [F.get(parts, i).try_cast("bigint") for i in range(4)]
    in_range = octets[0] <= 255
    for o in octets[1:]:
        in_range = in_range & (o <= 255)
    number = octets[0] * 16777216 + octets[1] * 65536 + octets[2] * 256 + octets[3]
    return F.when(ip.rlike(IPV4_TEXT) & in_range, number)
