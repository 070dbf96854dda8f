"""Block-wise sequence operators match a sequential pass over each group."""

import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from mailweave.operators import sequences
from tests.support import row_multiset, session_settings

_rng = random.Random(5)
# One large group, one with a constant value, and one with a single row.
GROUPS = {
    "mixed": [_rng.choice([None, 1, 1, 1, 2]) for _ in range(300)],
    "level": [4] * 100,
    "single": [None],
}


@pytest.fixture
def rows(spark):
    data = [(name, *row) for name, group in GROUPS.items() for row in enumerate(group)]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield spark.createDataFrame(data[::-1], "name string, place int, value int")


@pytest.fixture(params=["whole groups", "ranges", "given"])
def block(request, spark):
    if request.param == "ranges":
        request.getfixturevalue("like_a_cluster")
    return F.floor(F.col("place") / 7) if request.param == "given" else None


def test_running_total(rows, block):
    totals_df = sequences.running_total(
        rows, ["name"], ["place"], F.zeroifnull("value"), block
    )
    assert set(
        row_multiset(totals_df.select("name", "place", "running_total", "group_total"))
    ) == {
        (name, position, running_total, sum(filter(None, group)))
        for name, group in GROUPS.items()
        for position, running_total in enumerate(
            accumulate(value or 0 for value in group)
        )
    }


def test_with_previous(rows, block):
    lagged_df = sequences.with_previous(rows, ["name"], ["place"], "place", block)
    assert set(row_multiset(lagged_df.select("name", "place", "previous"))) == {
        (name, position, position - 1 if position else None)
        for name, group in GROUPS.items()
        for position in range(len(group))
    }


def test_collapse_streaks(rows, block):
    expected = {}
    for name, group in GROUPS.items():
        start = 0
        for value, streak in groupby(group):
            end = start + len(list(streak))
            expected[
                name, start, value, end - start, end if end < len(group) else None
            ] = 1
            start = end
    streaks_df = sequences.collapse_streaks(rows, ["name"], ["place"], "value", block)
    columns = ("name", "place", "value", "streak_length", "following.place")
    assert row_multiset(streaks_df.select(*columns)) == expected


def test_latest_per_key_keeps_whole_rows_and_treats_null_as_a_key(spark):
    data = [(None, 1, "old"), (None, 2, None), ("a", 1, "only")]
    df = spark.createDataFrame(data, "key string, version int, value string")
    latest_df = sequences.latest_per_key(df, ["key"], ["version"]).select(*df.columns)
    assert set(row_multiset(latest_df)) == set(data[1:])
