"""Test data: eight loans with two features and their hand-computed feature matrix."""

from riskloom import HistorySpec

SPEC = HistorySpec(("a", "b"))
SCHEMA = "id bigint, rn int, a int, b int"
LABEL_SCHEMA = "id bigint, flag int"
UPDATE_SCHEMA = (
    f"update_id bigint, {SCHEMA}, reported_at timestamp, received_at timestamp"
)

LOANS = [
    (1, 1, 0, 1),
    (1, 2, 1, 1),
    (1, 3, 0, 2),
    (2, 1, 1, 2),
    (3, 1, 2, 1),
    (3, 2, 0, 1),
    (4, 1, 0, 1),
    (4, 4, 2, 1),
]

COLUMNS = [
    f"{term}_{measure}"
    for measure in "xy"
    for term in ("a_0", "a_1", "a_2", "b_1", "b_2")
]
COLUMNS += ["history_length"]

MATRIX = [
    (1, 2, 1, 0, 2, 1, 0.6819, 0.3182, 0.0, 0.4388, 0.5613, 3),
    (2, 0, 1, 0, 0, 1, 0.0, 1.0, 0.0, 0.0, 1.0, 1),
    (3, 1, 0, 1, 2, 0, 0.7252, 0.0, 0.2748, 1.0, 0.0, 2),
    (4, 1, 0, 1, 2, 0, 0.1256, 0.0, 0.8744, 1.0, 0.0, 4),
]
