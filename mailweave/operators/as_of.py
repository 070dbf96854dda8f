"""Point-in-time (as-of) joins against the lookups.

The distinct submission times of a lookup are numbered from 0. A content row's *validity interval*
starts at the first submission that can see it and ends when one sees a higher ``row_id`` for its
key. Matching intervals to runs is a range join. To avoid a cross product within a heavily used
lookup, submissions are grouped into small buckets (``era``) that become part of the join key. Text
values are fetched last, and only for the selected rows. The number of tasks grows with the
content, while task size does not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailweave.operators.lookups import LOOKUP_ID_COLUMNS, LOOKUP_ROW_KEY, Lookups
from mailweave.operators.sequences import running_total
from mailweave.operators.skew import repartition_by_keys
from mailweave.workspace import materialize

SUBMISSIONS_PER_BUCKET = 16


def join_winners_as_of(lookups: Lookups, consumers: DataFrame) -> DataFrame:
    """Join `consumers` to the latest row per key of their lookup, as of their ``submitted_at``.

    `lookups.specs` must include ``submitted_at``, and `consumers` must be derived from those specs.
    """
    in_interval = F.col("submission_no").between(F.col("first_no"), F.col("last_no"))
    return join_by_submission_bucket(lookups, consumers).filter(in_interval)


def join_by_submission_bucket(lookups: Lookups, consumers: DataFrame) -> DataFrame:
    """Join `consumers` to the rows whose validity interval overlaps their submission bucket."""
    timeline = materialize(_build_timeline(lookups))
    submissions = timeline.filter("is_submission").select(
        *LOOKUP_ID_COLUMNS, F.col("moment").alias("submitted_at"), "submission_no"
    )
    numbered_consumers = lookups.busy_scopes.join(
        consumers,
        submissions,
        [*LOOKUP_ID_COLUMNS, "submitted_at"],
        spread_by=consumers.columns,
    )
    edits = timeline.filter(~F.col("is_submission"))
    intervals = lookups.with_values(
        _validity_intervals(lookups, edits), tasks=lookups.task_count
    )
    return lookups.hand_out(
        intervals.withColumn(
            "era",
            F.explode(
                F.sequence(
                    _submission_bucket("first_no"), _submission_bucket("last_no")
                )
            ),
        ),
        numbered_consumers.withColumn("era", _submission_bucket("submission_no")),
        on=["era"],
        tasks=lookups.task_count,
    )


def _build_timeline(lookups: Lookups) -> DataFrame:
    """Union each lookup's edits and submissions, with the first ``submission_no`` at or after each."""
    edits = lookups.candidates(keep=["updated_at", "slots"]).select(
        *LOOKUP_ROW_KEY, "row_id", "slots", F.col("updated_at").alias("moment")
    )
    submissions = lookups.specs.select(
        *LOOKUP_ID_COLUMNS, F.col("submitted_at").alias("moment")
    ).distinct()
    events = edits.filter(F.col("moment").isNotNull()).unionByName(submissions, True)
    flagged = events.withColumn("is_submission", F.col("slots").isNull())
    increment = F.col("is_submission").cast("int")
    order_cols = ["moment", "is_submission", "row_id"]
    with_totals = running_total(
        flagged, LOOKUP_ID_COLUMNS, order_cols, increment, tasks=lookups.task_count
    )
    return with_totals.withColumn("submission_no", F.col("running_total") - increment)


def _validity_intervals(lookups: Lookups, edits: DataFrame) -> DataFrame:
    """Return each row that some run selects, valid from submission ``first_no`` to ``last_no``.

    Edits are pre-aggregated to the highest ``row_id`` that first becomes visible at each
    submission. The window therefore holds at most one row per submission and salt (``slice_no``),
    however often a key was edited.
    """
    visible_edits = edits.filter(
        F.col("submission_no") < F.col("group_total")
    ).withColumns(
        {
            "first_no": F.col("submission_no"),
            "slice_no": lookups.hot_scopes.slice_no(["row_id"]),
        }
    )
    group_cols = [*LOOKUP_ROW_KEY, "first_no", "slice_no"]
    candidates = (
        repartition_by_keys(visible_edits, lookups.task_count, group_cols)
        .groupBy(*group_cols, "slots", "group_total")
        .agg(F.max("row_id").alias("row_id"))
        .drop("slice_no")
    )
    key_window = Window.partitionBy(*LOOKUP_ROW_KEY).orderBy("first_no")
    return (
        repartition_by_keys(candidates, lookups.task_count, LOOKUP_ROW_KEY)
        .withColumn("leader", F.max("row_id").over(key_window))
        .filter(F.col("row_id") == F.col("leader"))
        .withColumn(
            "last_no",
            F.coalesce(F.lead("first_no").over(key_window), "group_total") - 1,
        )
        .drop("leader", "group_total")
    )


def _submission_bucket(submission_col: str) -> Column:
    return F.floor(F.col(submission_col) / SUBMISSIONS_PER_BUCKET)
