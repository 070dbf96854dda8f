"""Tests that ID-list filtering matches join results without shuffling the wide table."""

from mailweave.operators.changes import apply_changes
from mailweave.operators.id_lists import anti_join_ids
from tests.support import row_multiset, shuffled_columns

IDS = [None, -(2**63), -65, -64, -1, 0, 1, 63, 64, 127, 2**63 - 1]


def test_anti_join_ids_matches_left_anti_join(spark):
    schema = "batch string, id bigint"
    join_keys = ["batch", "id"]
    pairs = [(batch, row_id) for batch in ("a", "b", None) for row_id in IDS]
    df, ids_df = (
        spark.createDataFrame(rows * 2, schema) for rows in (pairs, pairs[::2])
    )
    assert row_multiset(anti_join_ids(df, ids_df, join_keys)) == row_multiset(
        df.join(ids_df, join_keys, "left_anti")
    )


def test_apply_changes_does_not_shuffle_content(spark, like_a_cluster):
    content_df = spark.range(3).selectExpr("id AS row_id", "string(id) AS text")
    changes = [(0, None, "delete"), (1, "new", "upsert")]
    changes_df = spark.createDataFrame(changes, "row_id bigint, text string, op string")
    result_df = apply_changes(content_df, changes_df)
    assert not shuffled_columns(result_df)
    assert row_multiset(result_df) == {(1, "new"): 1, (2, "2"): 1}
