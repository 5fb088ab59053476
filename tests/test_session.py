"""The thread-pool runner used for independent writes."""

import pytest

from stockroom.session import run_concurrently


def test_results_keep_their_order():
    assert run_concurrently([lambda i=i: i * i for i in range(6)]) == [0, 1, 4, 9, 16, 25]
    assert run_concurrently([]) == []


def test_a_failure_is_raised_after_every_step_finishes():
    done = []

    def fail():
        raise ValueError("step failed")

    def ok():
        done.append(1)
        return 1

    with pytest.raises(ValueError, match="step failed"):
        run_concurrently([fail, ok, ok], max_workers=1)
    assert done == [1, 1]


def test_spark_jobs_from_threads(spark):
    counts = run_concurrently([lambda n=n: spark.range(n).count() for n in (10, 20, 30)])
    assert counts == [10, 20, 30]
