"""Tests for concurrent step execution and default session settings."""

from functools import partial

import pytest

from newslake.session import default_settings, run_concurrently


def test_concurrent_steps_inherit_caller_job_group(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        assert (
            run_concurrently(
                spark, [partial(sc.getLocalProperty, "spark.jobGroup.id")] * 2
            )
            == ["nightly"] * 2
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


def test_step_error_is_raised_after_other_steps_finish(spark):
    finished = []
    with pytest.raises(ValueError):
        run_concurrently(
            spark, [partial(int, "no number"), partial(finished.append, "other")]
        )
    assert finished == ["other"]


def test_defaults_do_not_override_session_config_and_are_unset_on_exit(
    spark, configure
):
    explicit_key = "spark.sql.files.maxRecordsPerFile"
    unset_key = "spark.sql.files.minPartitionNum"
    configure({explicit_key: "7"})
    with default_settings(spark, {explicit_key: "1", unset_key: "2"}):
        assert [spark.conf.get(key) for key in (explicit_key, unset_key)] == ["7", "2"]
    assert [spark.conf.get(key, None) for key in (explicit_key, unset_key)] == [
        "7",
        None,
    ]
