"""Tests that the models beat naive baselines on held-out attempts and handle limited training data."""

from datetime import datetime, timedelta

import numpy as np
import pytest

from mailweave.plans.audit import (
    TRAINING_CUTOFF,
    build_duration_model,
    run_failure_model,
)
from tests.support import run_sql, write_tables

PAST = datetime(2023, 6, 1)
FUTURE = datetime(2023, 11, 1)


def audit_log(directory, attempts):
    """Write an audit log from (start, source ID, build seconds, success) tuples and return the data directory."""
    rows = []
    for attempt_id, (start, source_id, seconds, succeeded) in enumerate(attempts):
        attempt = dict(
            attempt_id=attempt_id, source_id=source_id, log_table="details_log"
        )
        timestamps = dict(start_date=start, end_date=start + timedelta(seconds=seconds))
        for status, is_complete in (
            ("complete", 1),
            ("ended", 1) if succeeded else ("run_failed", 0),
        ):
            rows.append(
                dict(
                    attempt,
                    log_id=len(rows),
                    status=status,
                    is_complete=is_complete,
                    **timestamps,
                )
            )
    return write_tables(directory, {"audit_log": rows})


def test_duration_model_outperforms_median_baseline(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    sql = f"""
        SELECT median(epoch(end_date - start_date)) FROM audit_log
        WHERE status = 'complete' AND end_date > start_date AND start_date < '{TRAINING_CUTOFF}'
    """
    ((median,),) = run_sql(data_dir, sql)[1]
    predictions = build_duration_model(spark, data_dir).toPandas()
    log_mae = (
        np.log(predictions.predicted_seconds / predictions.actual_seconds).abs().mean()
    )
    assert log_mae <= 0.7 * np.log(median / predictions.actual_seconds).abs().mean()


def test_failure_model_meets_auc_and_calibration_thresholds(spark, data_root):
    predictions = run_failure_model(spark, f"{data_root}/sf0.1").toPandas()
    num_failed = predictions.failed.sum()
    num_succeeded = (~predictions.failed).sum()
    rank_sum = predictions.risk.rank()[predictions.failed].sum()
    assert (rank_sum - num_failed * (num_failed + 1) / 2) / (
        num_failed * num_succeeded
    ) >= 0.68
    assert predictions.risk.mean() == pytest.approx(predictions.failed.mean(), abs=0.05)


def test_prediction_for_unseen_source_falls_between_known_sources(spark, tmp_path):
    train_attempts = [(PAST, 1, 10, True), (PAST, 2, 1000, False)] * 30 + [
        (PAST, 1, -3000, True)
    ]
    holdout_attempts = [(FUTURE, source_id, 50, False) for source_id in (1, 2, 3)]
    data_dir = audit_log(tmp_path, train_attempts + holdout_attempts)
    for model in (build_duration_model, run_failure_model):
        predictions = model(spark, data_dir).sort("source_id").collect()
        fast, slow, unseen = (row[-1] for row in predictions)
        assert 0 < fast < unseen < slow


def test_single_training_example_predicts_duration_but_not_risk(spark, tmp_path):
    data_dir = audit_log(tmp_path, [(PAST, 1, 20, True), (FUTURE, 2, 50, False)])
    assert build_duration_model(spark, data_dir).collect() == [
        (1, 2, 50, pytest.approx(20))
    ]
    assert run_failure_model(spark, data_dir).collect() == []


def test_models_return_no_predictions_without_training_data(spark, tmp_path):
    data_dir = audit_log(tmp_path, [(FUTURE, 1, 20, True), (FUTURE, 2, 50, False)])
    assert build_duration_model(spark, data_dir).collect() == []
    assert run_failure_model(spark, data_dir).collect() == []
