"""Test that jobs return the same rows when Spark recomputes shuffle output, as it does after executor loss."""

import threading
from functools import partial

import pytest

from tests.comparing import assert_matches_sql
from tunemill.plans import (
    loads,
    loads_sql,
    matrices,
    matrices_sql,
    networks,
    networks_sql,
)
from tunemill.session import run_concurrently

JOBS = {
    loads.rank_load: loads_sql.RANK_LOAD,
    matrices.rating_matrix_build: matrices_sql.RATING_MATRIX_BUILD,
    networks.listening_components: networks_sql.LISTENING_COMPONENTS,
}


@pytest.fixture
def losses(spark):
    """Repeatedly unregister all completed shuffle output. Yield a list of the job IDs affected by each loss.

    Each job is affected at most once, so no stage exhausts its retries.
    """
    sc = spark.sparkContext
    stop_event = threading.Event()
    affected_jobs = []
    spark_env = sc._jsc.sc().env()

    def drop_shuffle_outputs():
        while not stop_event.wait(0.3):
            active_jobs = set(sc.statusTracker().getActiveJobsIds())
            if active_jobs and not (affected_jobs and active_jobs & affected_jobs[-1]):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
                affected_jobs.append(
                    active_jobs.union(sc.statusTracker().getActiveJobsIds())
                )

    thread = threading.Thread(target=drop_shuffle_outputs)
    thread.start()
    yield affected_jobs
    stop_event.set()
    thread.join()


def test_load_indexing_and_iterative_jobs_recover_from_shuffle_loss(
    spark, odd_dir, losses
):
    def assert_job_matches_sql(job):
        assert_matches_sql(job(spark, odd_dir), odd_dir, JOBS[job])

    run_concurrently(spark, *(partial(assert_job_matches_sql, job) for job in JOBS))
    assert len(losses) >= 3
