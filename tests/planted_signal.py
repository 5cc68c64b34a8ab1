"""Synthetic borrowers who default mostly when their latest loan has ``a = 2``; ``b`` is noise."""

import random
from dataclasses import dataclass

from tests.helpers import write_parquet
from tests.tiny_history import SCHEMA

N_BORROWERS = 600
RISKY, SAFE, UNKNOWN = 9001, 9002, 9003


@dataclass(frozen=True)
class LenderDataset:
    histories: str
    labels: str
    applicants: str


def write_lender_dataset(output_dir):
    rng = random.Random(3)
    loans = [(None, 1, 0, 0), (-1, 1, 0, 0), (-2, 1, 0, 0)]
    labels = [(-1, None), (-3, 1)]
    for id_ in range(N_BORROWERS):
        borrower_loans = [
            (id_, rn, rng.randrange(3), rng.choice([0, 1, None]))
            for rn in range(1, rng.randint(2, 4))
        ]
        loans += borrower_loans
        labels.append(
            (id_, int(rng.random() < (0.75 if borrower_loans[-1][2] == 2 else 0.05)))
        )
    for part in range(2):
        write_parquet(
            output_dir / "histories" / f"train_{part}.parquet", loans[part::2], SCHEMA
        )
    applicants = [
        (RISKY, 1, 0, 0),
        (RISKY, 2, 2, 0),
        (SAFE, 1, 2, 0),
        (SAFE, 2, 0, 0),
        (UNKNOWN, None, 99, None),
    ]
    return LenderDataset(
        str(output_dir / "histories"),
        write_parquet(output_dir / "labels.parquet", labels, "id bigint, flag int"),
        write_parquet(output_dir / "applicants.parquet", applicants, SCHEMA),
    )
