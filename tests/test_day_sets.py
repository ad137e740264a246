"""Tests for day bitmasks: each day's state reflects only the updates received before it."""

from creditloom.operators.day_sets import DAY_MASK, DAYS_PER_PASS, with_days_after
from creditloom.operators.hot_keys import NO_HOT_KEYS
from creditloom.servicing.repayments import deciding_updates, apply_repayment_updates
from tests.building import day, table, update


def test_full_pass_returns_point_in_time_repayment_for_each_day(spark):
    updates_df = table(
        spark,
        "repayment_updates",
        update(2, 10, total_pymnt=700),
        update(1, 5, total_pymnt=650, received_at=day(20)),
        update(3, 29.5, is_deleted=True),
        update(4, 61.5, total_pymnt=900),
        update(5, 62, total_pymnt=999),
    )
    days = [day(offset).date() for offset in range(DAYS_PER_PASS)]
    effective_df = deciding_updates(with_days_after(updates_df, "received_at", days))
    rows = apply_repayment_updates(
        table(spark, "raw_repayments", {}), effective_df, NO_HOT_KEYS
    ).collect()
    totals = [
        [row.total_pymnt for row in rows if row[DAY_MASK] >> n & 1]
        for n in range(len(days))
    ]
    assert totals == [[600]] * 11 + [[700]] * 19 + [[]] * 32 + [[900]]
