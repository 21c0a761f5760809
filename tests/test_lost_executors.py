"""Check that jobs return the same results under repeated executor loss."""

import threading

import pytest

from tests.support import assert_rows_equal, rows
from wordwash.plans import networks
from wordwash.plans.catalog import JOBS, STATEMENTS

STAGES_BETWEEN_LOSSES = 3


class ExecutorLossSimulator(threading.Thread):
    """Context manager that discards all shuffle outputs and cached blocks every few stages.

    Retried stages are counted only once, so a job can finish however many retries it needs.
    """

    def __init__(self, spark):
        super().__init__()
        self._context = spark.sparkContext
        self._done = threading.Event()
        self.count = 0

    def __enter__(self):
        self.start()
        return self

    def __exit__(self, *_):
        self._done.set()
        self.join()

    def run(self):
        seen_stage_ids = set()
        while not self._done.wait(0.02):
            seen_stage_ids.update(self._context.statusTracker().getActiveStageIds())
            if len(seen_stage_ids) >= STAGES_BETWEEN_LOSSES * (self.count + 1):
                self._lose_everything()
                self.count += 1

    def _lose_everything(self):
        jsc = self._context._jsc
        block_manager = jsc.sc().env().blockManager()
        jsc.sc().dagScheduler().workerRemoved(
            "worker", block_manager.blockManagerId().host(), "test"
        )
        for rdd_id in list(jsc.getPersistentRDDs()):
            block_manager.master().removeRdd(rdd_id, False)


@pytest.mark.parametrize(
    "name",
    [
        "vocabulary_coverage",
        "frequent_word_sets",
        "mention_circles",
        "merge_word_counts",
        "stream_clean_fan_out",
        "stream_drop_resent",
        "stream_word_count",
        "stream_author_sessions",
    ],
)
def test_job_matches_sql_after_executor_loss(spark, odd, name):
    with ExecutorLossSimulator(spark) as simulator:
        assert_rows_equal(JOBS[name](spark, odd.path), odd.sql(STATEMENTS[name]))
    assert simulator.count


def test_cached_graph_is_recomputed_after_executor_loss(spark, odd):
    def compute_scores():
        return dict(
            rows(networks.keyword_rank(spark, odd.path).select("word", "score"))
        )

    with ExecutorLossSimulator(spark) as simulator:
        scores_after_loss = compute_scores()
    assert simulator.count and scores_after_loss == pytest.approx(
        compute_scores(), rel=2e-6
    )
