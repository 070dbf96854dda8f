"""Tests for stratified sampling of test-send recipients."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from mailweave.operators.recipients import sample_proof_recipients
from mailweave.plans.recipients import sample_test_sends
from mailweave.sources.tables import Tables
from tests.support import row_multiset


def test_samples_up_to_three_recipients_per_stratum(spark, odd_dir):
    strata = defaultdict(set)
    samples = defaultdict(list)
    for row in (
        Tables(spark, odd_dir)["travelers"].filter("campaign_id IS NOT NULL").collect()
    ):
        strata[row.run_id, row.campaign_id, row.tier].add(row.recipient_id)
    for row in sample_test_sends(spark, odd_dir).orderBy("pick_no").collect():
        samples[row[:3]].append(row)
    assert samples.keys() == strata.keys()
    for stratum, sample in samples.items():
        size = len(strata[stratum])
        assert [row[3:5] for row in sample] == [
            (i + 1, size) for i in range(min(size, 3))
        ]
        assert len({row.recipient_id for row in sample} & strata[stratum]) == len(
            sample
        )


def test_sample_depends_on_seed_but_not_row_order(spark, odd_dir):
    travelers_df = Tables(spark, odd_dir)["travelers"]
    sample = row_multiset(sample_proof_recipients(travelers_df, seed=1))
    assert sample == row_multiset(
        sample_proof_recipients(
            travelers_df.orderBy(F.desc("recipient_id")).repartition(5), 1
        )
    )
    assert sample != row_multiset(sample_proof_recipients(travelers_df, seed=2))


def test_sampling_is_uniform_within_strata(spark):
    travelers_df = spark.range(20_000).selectExpr(
        "id AS recipient_id",
        "id DIV 10 AS run_id",
        "1 AS campaign_id",
        "'pebble' AS tier",
    )
    position_counts = Counter(
        row.recipient_id % 10 for row in sample_proof_recipients(travelers_df).collect()
    )
    assert len(position_counts) == 10 and all(
        520 < count < 680 for count in position_counts.values()
    )
