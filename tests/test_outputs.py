"""Events, quarantine and counts of cleansed batches, read back from what was written."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import bag, diff
from trackwash.plans import cleanse
from trackwash.plans.common import Inputs
from trackwash.plans.outputs import CleansedBatches, cleansed_with_fates


def _same(got, want):
    got, want = bag(got.collect(), want.columns), bag(want.collect(), want.columns)
    assert got == want and want, diff(want, got)


def test_a_batch_without_a_manifest_is_not_visible(spark, sf0001, tmp_path, monkeypatch):
    inputs, batches = Inputs(spark, sf0001), CleansedBatches(spark, str(tmp_path))
    rows = cleansed_with_fates(inputs.tables.messages.where("pos % 20 = 0"), inputs.lookup())

    def lose(_):
        raise RuntimeError("lost")

    with monkeypatch.context() as patched:
        # Counting fails after the rows are written.
        patched.setattr(F, "count_if", lose)
        with pytest.raises(RuntimeError, match="lost"):
            batches.commit("a", rows)
    assert list(tmp_path.glob("rows/*"))
    with pytest.raises(FileNotFoundError):
        batches.events()
    assert batches.commit("a", rows)
    assert batches.events().count() == rows.where("event is not null").count()
