"""Credit scoring from loan histories on Apache Spark.

Loan histories are aggregated into category counts and recency-weighted shares. Boosted trees are tuned
and compared on these features, and saved models score new applicants in batch or streaming mode.
"""

from riskloom.schema import CREDIT, HistorySpec
from riskloom.session import build_session

__all__ = ["CREDIT", "HistorySpec", "build_session"]
