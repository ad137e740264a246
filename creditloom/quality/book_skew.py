"""Detect skewed join keys in the loan book that require salting."""

from __future__ import annotations

from collections import Counter
from collections.abc import Container
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from creditloom.concurrency import run_concurrently
from creditloom.operators.columns import clean_text_columns
from creditloom.operators.hot_keys import (
    HotKeys,
    find_hot_keys,
    find_hot_keys_after_join,
)


@dataclass(frozen=True)
class BookSkew:
    """Hot keys for the joins between loans, repayments and members.

    Repayments have no ``member_id``, so their hot members are derived from their hot loan IDs.
    """

    members_in_loans: HotKeys
    members_in_repayments: HotKeys
    ids_in_loans: HotKeys
    ids_in_repayments: HotKeys

    @classmethod
    def of(cls, loans: DataFrame, repayments: DataFrame) -> BookSkew:
        """Detect hot keys by sampling. Raw data works as well as cleaned and is cheaper to read."""
        loan_keys = clean_text_columns(loans.select("loan_id", "member_id"))
        members_in_loans, ids_in_loans, ids_in_repayments = run_concurrently(
            loans.sparkSession,
            lambda: find_hot_keys(loan_keys, ["member_id"]),
            lambda: find_hot_keys(loan_keys, ["loan_id"]),
            lambda: find_hot_keys(
                clean_text_columns(repayments.select("loan_id")), ["loan_id"]
            ),
        )
        members_in_repayments = find_hot_keys_after_join(
            loan_keys, "member_id", "loan_id", ids_in_repayments
        )
        return cls(
            members_in_loans, members_in_repayments, ids_in_loans, ids_in_repayments
        )

    @property
    def members_in_pairs(self) -> HotKeys:
        """Hot member keys after joining loans with repayments."""
        return Counter(self.members_in_loans) | Counter(self.members_in_repayments)

    def without_members(self, member_hashes: Container[int]) -> BookSkew:
        """Return a copy with the given hashes removed from the hot member keys."""

        def filter_hot_keys(hot_keys: HotKeys) -> HotKeys:
            return {
                key: salt_count
                for key, salt_count in hot_keys.items()
                if key not in member_hashes
            }

        return replace(
            self,
            members_in_loans=filter_hot_keys(self.members_in_loans),
            members_in_repayments=filter_hot_keys(self.members_in_repayments),
        )
