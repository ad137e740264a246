"""Tests that results are unchanged when executor loss causes only some map tasks to be rerun."""

import pytest

from creditloom.jobs import get_all_jobs
from tests.comparing import assert_same_rows

JOBS = get_all_jobs()
HOT_KEY_SPLITTING_JOBS = (
    "score_payment_weighted",
    "unscored_loan_reasons",
    "portfolio_cube",
    "falling_repayment_totals",
)


def get_shuffle_ids(spark):
    ids_str = (
        spark._jsc.sc().env().mapOutputTracker().shuffleStatuses().keys().mkString(" ")
    )
    return set(map(int, ids_str.split()))


def unregister_first_map_outputs(spark, shuffle_ids):
    """Simulate executor loss by unregistering the first map task's output in each shuffle."""
    spark_env = spark._jsc.sc().env()
    tracker = spark_env.mapOutputTracker()
    block_manager_id = spark_env.blockManager().blockManagerId()
    for shuffle_id in shuffle_ids:
        tracker.unregisterMapOutput(shuffle_id, 0, block_manager_id)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", HOT_KEY_SPLITTING_JOBS)
def test_hot_key_splitting_is_deterministic_after_map_output_loss(
    spark, awkward_dir, name
):
    result_df = JOBS[name](spark, awkward_dir)
    existing_shuffle_ids = get_shuffle_ids(spark)
    baseline_rows = result_df.collect()
    job_shuffle_ids = get_shuffle_ids(spark) - existing_shuffle_ids
    assert baseline_rows and job_shuffle_ids
    unregister_first_map_outputs(spark, job_shuffle_ids)
    assert_same_rows(result_df.collect(), baseline_rows)
