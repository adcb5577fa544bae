"""Code-to-label lookups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Gender codes: 0 is female (女), 1 is male (男); any other code is 'ukn'.
GENDER_LABELS = {0: "女", 1: "男"}
UNKNOWN_GENDER = "ukn"


def gender_label(code: Column) -> Column:
    out = F.when(code.isNull(), F.lit(None).cast("string"))
    for k, label in GENDER_LABELS.items():
        out = out.when(code == k, F.lit(label))
    return out.otherwise(F.lit(UNKNOWN_GENDER))
