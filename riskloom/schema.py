"""Schema definitions for history tables, including the lender's credit history."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace

LABEL = "flag"
FEATURES = "features"
HISTORY_LENGTH = "history_length"
FILE_NAME = "file_name"

# Misspelled name of the history length column, used by older matrices and staged parts.
LEGACY_HISTORY_LENGTH = "history_lenght"

# Encoded categorical columns of a loan, in the credit bureau's source order.
CREDIT_FEATURES = (
    # Age and term
    "pre_since_opened",
    "pre_since_confirmed",
    "pre_pterm",
    "pre_fterm",
    "pre_till_pclose",
    "pre_till_fclose",
    # Amounts and cost
    "pre_loans_credit_limit",
    "pre_loans_next_pay_summ",
    "pre_loans_outstanding",
    "pre_loans_total_overdue",
    "pre_loans_max_overdue_sum",
    "pre_loans_credit_cost_rate",
    # Delinquencies by days-past-due bucket, then a no-delinquency flag for each bucket
    "pre_loans5",
    "pre_loans530",
    "pre_loans3060",
    "pre_loans6090",
    "pre_loans90",
    "is_zero_loans5",
    "is_zero_loans530",
    "is_zero_loans3060",
    "is_zero_loans6090",
    "is_zero_loans90",
    # Ratios to the credit limit
    "pre_util",
    "pre_over2limit",
    "pre_maxover2limit",
    "is_zero_util",
    "is_zero_over2limit",
    "is_zero_maxover2limit",
    # Monthly payment statuses
    *(f"enc_paym_{month}" for month in range(25)),
    # Loan attributes
    "enc_loans_account_holder_type",
    "enc_loans_credit_status",
    "enc_loans_credit_type",
    "enc_loans_account_cur",
    # Closure flags
    "pclose_flag",
    "fclose_flag",
)


@dataclass(frozen=True)
class HistorySpec:
    """Column names and recency weighting parameters for a history table.

    Attributes:
        features: Categorical columns, either all integers or all strings.
        keys: Key columns that identify the entity a history belongs to.
        position: Integer column with a row's sequence number within its history; higher is more recent.
        exponent: Exponent of the recency weight, ``(position / max position) ** exponent``.
        decimals: Number of decimal places kept for each row's raw and normalised weight.
        label: Label column name in label tables and stored matrices. Internally, the column is named ``flag``.
    """

    features: tuple[str, ...]
    keys: tuple[str, ...] = ("id",)
    position: str = "rn"
    exponent: float = 1.4
    decimals: int = 4
    label: str = LABEL

    def __post_init__(self) -> None:
        if len({name.lower() for name in self.columns}) < len(self.columns):
            raise ValueError(
                "keys, position and features must all be different columns"
            )
        if self.exponent < 0:
            raise ValueError("exponent must not be negative")
        if not 0 <= self.decimals <= 6:
            raise ValueError("decimals must be between 0 and 6")

    @property
    def columns(self) -> tuple[str, ...]:
        return (*self.keys, self.position, *self.features)

    @property
    def ticks(self) -> int:
        """Fixed-point scale factor for weights. Integer sums are exact in any order; floating-point sums are not."""
        return 10**self.decimals

    def with_features(self, features: Iterable[str]) -> HistorySpec:
        return replace(self, features=tuple(features))


CREDIT = HistorySpec(CREDIT_FEATURES)
