"""Tests for prefilters, which may produce false positives but never false negatives."""

import pytest

from mailweave.operators import screens
from tests.support import row_multiset


@pytest.mark.parametrize(
    ("buckets", "passing"), [(screens.BUCKETS, [-1, 2]), (1, [-1, 0, 1, 2])]
)
def test_prefilter_keeps_matching_rows_once_across_int_and_bigint_keys(
    spark, monkeypatch, buckets, passing
):
    monkeypatch.setattr(screens, "BUCKETS", buckets)
    df = spark.range(-1, 3).selectExpr("int(id) AS id")
    requested_df = spark.createDataFrame([(-1,), (2,), (2,), (None,)], "id bigint")
    assert row_multiset(screens.prefilter_rows(df, requested_df, ["id"])) == {
        (key,): 1 for key in passing
    }


def test_prefilter_keeps_requested_parts_beyond_bitmask_width(spark):
    df = spark.range(1).selectExpr("id", "sequence(0, 69) AS numbers")
    requested_df = spark.createDataFrame(
        [(0, [63]), (0, [66])], "id bigint, parts array<int>"
    )
    filtered_df = screens.prefilter_rows_by_parts(
        df, requested_df, ["id"], requested_df["parts"]
    )
    ((numbers,),) = filtered_df.select(
        screens.mask_unrequested_parts("numbers", range(70))
    ).collect()
    assert numbers == [i if i in (2, 63, 66) else None for i in range(70)]
