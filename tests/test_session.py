"""Work folders of jobs with several steps."""

from __future__ import annotations

import os

import pytest

from triplake.session import checkpoint_root, materialize, materialize_alone


def folders(spark, mark):
    root = checkpoint_root(spark).removeprefix("file:")
    return sorted(n.rpartition("-")[0] for n in os.listdir(root) if n.startswith(mark))


def test_only_the_result_of_a_job_stays(spark):
    def inner():
        return materialize(spark.range(5), "alone-a").where("id > 1")

    def outer():
        part = materialize_alone(spark, inner, "alone-b")
        assert folders(spark, "alone-") == ["alone-b", "alone-kept"]
        return part.join(materialize(spark.range(4), "alone-c"), "id")

    kept = materialize(spark.range(1), "alone-kept")
    result = materialize_alone(spark, outer, "alone-d")
    assert folders(spark, "alone-") == ["alone-d", "alone-kept"]
    assert sorted(r.id for r in result.collect()) == [2, 3] and kept.count() == 1


def test_a_failed_job_leaves_nothing(spark):
    def broken():
        materialize(spark.range(3), "failed-a")
        raise ValueError("stopped")

    with pytest.raises(ValueError):
        materialize_alone(spark, broken, "failed-b")
    assert folders(spark, "failed-") == []
