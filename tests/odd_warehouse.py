"""A small synthetic warehouse covering the edge cases that the table schemas allow."""

import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from riskloom.schema import CREDIT_FEATURES

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1
LONG_MAX = 2**63 - 1
NAN, INF = float("nan"), float("inf")
HOT_ID = 4_000_000_001
IDS = [HOT_ID, LONG_MAX, -LONG_MAX - 1, 0, -7, *range(101, 141)]
BASE_TIMESTAMP = datetime(2025, 3, 1, tzinfo=UTC)
TIMESTAMP_TYPE = pa.timestamp("us", "UTC")

FILES = [
    "train_0.parquet",
    "train_10.parquet",
    "train_2.parquet",
    "train_0\u00e9\U0001f600",
    "train a+b%20{c}[*].parquet",
    "train/nested=1",
    "train",
    "Train_1.parquet",
    "late_train_0.parquet",
    "_hidden",
    "007",
    "7",
    "",
]

LOAN_TYPES = {"id": pa.int64(), "rn": pa.int32()} | dict.fromkeys(
    CREDIT_FEATURES, pa.int32()
)


def write_edge_case_warehouse(output_dir, seed=7):
    rng = random.Random(seed)
    tables = {
        "credit_history": _make_history(rng, IDS, stray=(-1, 10, INT_MIN)),
        "scoring_history": _make_history(
            rng, [*IDS[:12], 900, 901], stray=(-1, 77, INT_MAX)
        ),
        "credit_target": _make_labels(rng),
        "history_updates": _make_updates(rng),
        "target_lines": _make_label_lines(rng),
        "saved_matrix": _make_saved_matrix(rng),
        "model_candidates": _make_candidates(),
        "fold_predictions": _make_predictions(rng),
        "curve_points": _make_curve_points(rng),
        "events": _make_events(rng),
        "orders": _make_orders(rng),
        "count_parts": _make_wide_parts(rng, pa.int32(), [0, 1, 7, -1, INT_MAX], {}),
        "share_parts": _make_wide_parts(
            rng,
            pa.float64(),
            [0.0, 0.1234, 1 / 3, NAN, INF],
            {"history_length": pa.int32()},
        ),
    }
    for name, (types, rows) in tables.items():
        rng.shuffle(rows)
        (output_dir / f"{name}.parquet").mkdir()
        for part in range(2):
            records = [dict(zip(types, row, strict=True)) for row in rows[part::2]]
            table = pa.Table.from_pylist(records, pa.schema(types))
            pq.write_table(
                table,
                output_dir / f"{name}.parquet" / f"part-{part}.parquet",
                write_statistics=False,
            )


def _make_feature_codes(rng, stray):
    """Sample one loan's feature codes. Most features are always null to keep the matrix narrow and the tests fast."""
    choices = {
        "pre_since_opened": (0, 1, 2, None, *stray),
        "pre_fterm": (3, 3, 3, None),
        "is_zero_loans530": (0, 1),
        "pre_util": (2, 10, 11, *stray),
        "enc_paym_1": (0, 1, None),
        "enc_paym_10": (0, 1),
        "fclose_flag": (0, 0, 0, 0, 0, 0, 0, 1),
    }
    return [rng.choice(choices.get(feature, (None,))) for feature in CREDIT_FEATURES]


def _make_history(rng, ids, stray):
    loans = [
        (id_, rn)
        for id_ in ids[1:]
        for rn in rng.sample(range(1, 13), rng.randint(1, 4))
    ]
    loans += [(HOT_ID, rn) for rn in (*range(-1, 40), *[None] * 15, *[5] * 15)]
    loans += [
        (None, 1),
        (None, None),
        (1, None),
        (1, None),
        (2, 0),
        (3, -4),
        (3, INT_MIN),
        (4, 1),
        (4, INT_MAX),
    ]
    loans += [(5, 1)] * 32 + [(8, 1)]
    rows = [(*loan, *_make_feature_codes(rng, stray)) for loan in loans]
    rows += [
        (6, 3, *[None] * len(CREDIT_FEATURES)),
        (None, 2, *[55] * len(CREDIT_FEATURES)),
    ]
    rows += rng.sample(rows, 10) + [(HOT_ID, 50, *_make_feature_codes(rng, stray))] * 20
    return LOAN_TYPES | {"file_name": pa.string()}, [
        (*row, rng.choice(FILES)) for row in rows
    ]


def _make_labels(rng):
    flags = {
        id_: int(rng.random() < 0.35)
        for id_ in (*IDS[:-3], 1, 2, 3, 4, 5, 6, 8, 700, 701)
    }
    flags |= {101: None, 102: 2, 103: -1, 702: None}
    return {"id": pa.int64(), "flag": pa.int32()}, list(flags.items())


def _make_updates(rng):
    loans = [
        (rng.choice([*IDS[:12], 1, 800, None]), rng.choice([1, 2, 5, 0, None]))
        for _ in range(70)
    ]
    loans += [(HOT_ID, 5)] * 25 + [(8, 1)]
    report_times = [
        None,
        BASE_TIMESTAMP,
        BASE_TIMESTAMP,
        BASE_TIMESTAMP - timedelta(microseconds=1),
        datetime(1969, 12, 31, 23, tzinfo=UTC),
    ]
    rows = [
        (
            update_id - 20,
            *loan,
            *(
                _make_feature_codes(rng, (-1, 42, 55))
                if loan != (8, 1)
                else [None] * len(CREDIT_FEATURES)
            ),
            rng.choice(report_times),
            BASE_TIMESTAMP + timedelta(hours=rng.randrange(700)),
        )
        for update_id, loan in enumerate(loans)
    ]
    types = (
        {"update_id": pa.int64()}
        | LOAN_TYPES
        | {"reported_at": TIMESTAMP_TYPE, "received_at": TIMESTAMP_TYPE}
    )
    return types, rows + rng.sample(rows, 15) + [rows[-2]] * 20


def _make_label_lines(rng):
    # Mix valid lines in every accepted format with synthetic, deliberately malformed ones.
    valid_lines = [
        "101,1",
        "102,0",
        " 104 ,\t1\r",
        '"105","0"',
        "106.0,1.0",
        "000107,001",
        "9" * 18 + ",1",
        "104,0",
    ]
    valid_lines += ['950,"1.0"', "702,0"]
    invalid_lines = [
        "",
        " \t\r",
        "id,flag",
        "\ufeff101,1",
        "101",
        "101,1,",
        "101;1",
        "101,2",
        "+101,1",
        "101,-0",
    ]
    invalid_lines += [
        "\u0661\u0660\u0661,1",
        "101,1\u00a0",
        "9" * 19 + ",1",
        '"101,1"',
        '" 101",1',
    ]
    invalid_lines += ['""101"",1', "101.00,1", ","]
    invalid_lines += [
        "101,1\n",
        "101,1\u2028",
        "101," + "0" * 19,
        '"101,1',
        "\x0b",
        " " * 20_000 + "note",
    ]
    rows = []
    for name, day in (("b.csv", 1), ("a.csv", 1), ("\u00e9.csv", 1), ("z.csv", 0)):
        lines = [
            "108,1",
            *rng.sample(valid_lines, 7),
            *rng.sample(invalid_lines, 18),
            f"109,{rng.randrange(2)}",
        ]
        rows += [
            (name, line_no, line, BASE_TIMESTAMP + timedelta(day))
            for line_no, line in enumerate(lines, start=1)
        ]
    return {
        "file_name": pa.string(),
        "line_no": pa.int64(),
        "line": pa.string(),
        "received_at": TIMESTAMP_TYPE,
    }, rows


def _make_saved_matrix(rng):
    terms = [
        "is_zero_loans530_0",
        "is_zero_loans530_1",
        "pre_util_10",
        "pre_util_2",
        "pre_util_-1",
    ]
    terms += ["enc_paym_1_0", "enc_paym_10_0", "enc_loans_credit_type_5"]
    choices = {
        f"{term}_x": (0.0, 0.0, -0.0, 1.0, 1.0, 2.0, None, NAN) for term in terms
    }
    choices |= {f"{term}_y": (0.0, 0.1 + 0.2, 0.3, 1 / 3, None) for term in terms}
    choices |= {
        "pre_util_2_y": (None, NAN),
        "enc_paym_1_0_y": (INF, -INF, 5e-324, 1.7e308, -2.5),
    }
    choices["history_length"] = (1.0, 2.0, 3.5)
    rows = [
        (
            index * 3 - 10,
            rng.choice(IDS),
            *(rng.choice(values) for values in choices.values()),
            rng.choice((0.0, 0.0, 0.0, -0.0, 1.0, 1.0, 0.5, 2.0, None, NAN, INF)),
        )
        for index in range(70)
    ]
    return {"row_index": pa.int64(), "id": pa.int64()} | dict.fromkeys(
        [*choices, "flag"], pa.float64()
    ), rows


def _make_candidates():
    types = {
        "candidate_id": pa.int64(),
        "family": pa.string(),
        "max_depth": pa.int32(),
        "l2": pa.float64(),
    }
    types |= {
        "num_leaves": pa.int32(),
        "learning_rate": pa.float64(),
        "max_trees": pa.int32(),
    }
    types |= {"patience": pa.int32(), "balanced": pa.bool_()}
    return types, [
        (1, "subsampled", 2, 0.1, None, 0.1, 2, 10, False),
        (2, "subsampled", 3, 0.1, None, 0.1, 2, 0, False),
        (3, ' odd, "name"\n', 3, 1.0, 5, 0.3, 3, INT_MAX, True),
        (4, "", 1, 2.0, None, 0.01, 1, -3, True),
        (5, "Subsampled", 2, 2.0, 2, 0.5, 2, 7, False),
        (-6, "slow_balanced", 2, 2.0, None, 0.01, 2, 5, True),
    ]


def _make_predictions(rng):
    scores = [
        0.0,
        -0.0,
        0.05,
        0.15,
        0.35,
        0.5,
        0.5,
        1.0,
        1e-300,
        *(rng.random() for _ in range(25)),
    ]
    malformed = [
        None,
        [],
        [0.3],
        [0.3, None],
        [0.3, NAN],
        [0.3, 1.01],
        [0.3, -0.01],
        [0.3, INF],
        [NAN, 0.7, 0.1],
    ]
    rows = [
        (
            rng.choice(
                [
                    HOT_ID,
                    rng.choice([*IDS, 700, 999, None]),
                    rng.choice([*IDS, 1, 2, 3, 8]),
                ]
            ),
            rng.choice([1, 1, 1, 3, 4, 99, None]),
            rng.choice([1, 1, 2, 3, 5, 6, -1, None]),
            rng.choice(malformed) if rng.random() < 0.15 else [0.0, rng.choice(scores)],
        )
        for _ in range(500)
    ]
    rows += [
        (id_, 2, fold, proba) for id_, candidate, fold, proba in rows if candidate == 1
    ]
    rows += [(HOT_ID, 5, 1, [0.5, 0.5])] * 3
    types = {
        "id": pa.int64(),
        "candidate_id": pa.int64(),
        "fold": pa.int32(),
        "proba": pa.list_(pa.float64()),
    }
    return types, rows


def _make_curve_points(rng):
    losses = (0.3, 0.4, 0.55, None, NAN, INF, -INF)
    aucs = (0.0, 0.6, 0.6, 0.65, 0.7, 0.7, 0.75, 0.8, 1.0, 1.5, -0.1, None, NAN)
    curves = [
        (run, candidate, fold)
        for run in (1, 2)
        for candidate in (1, 2, 3, 4, 5, 99)
        for fold in (1, 2)
    ]
    points = [
        (*curve, rng.choice(range(-5, 45, 5)))
        for curve in curves
        for _ in range(rng.randint(1, 10))
    ]
    points += [(3, 1, 1, rng.randrange(60)) for _ in range(90)]
    rows = [
        (*point, rng.choice(losses), rng.choice(aucs), rng.choice(losses))
        for point in points
    ]
    rows += [
        (4, 3, 1, INT_MIN, 0.5, 0.6, 0.5),
        (4, 3, 1, INT_MAX, 0.5, 0.5, 0.5),
        (5, 3, 1, INT_MAX, 0.5, 0.5, 0.5),
    ]
    types = {
        "run_id": pa.int64(),
        "candidate_id": pa.int64(),
        "fold": pa.int32(),
        "iter": pa.int32(),
    }
    return (
        types
        | dict.fromkeys(("train_logloss", "valid_auc", "valid_logloss"), pa.float64()),
        rows,
    )


def _make_events(rng):
    event_types = [
        "click",
        "Click",
        "click ",
        "",
        "\u00e9",
        "e\u0301",
        "\U0001f600",
        "\uffee",
        None,
    ]
    timestamps = [None, *(datetime(2024, 1, day) for day in range(1, 5))]
    rows = [
        (
            rng.randrange(9),
            rng.choice(timestamps),
            rng.choice([7, 7, None, rng.randrange(9)]),
            rng.choice(event_types),
        )
        for _ in range(110)
    ]
    types = {
        "event_id": pa.int64(),
        "ts": pa.timestamp("us"),
        "user_id": pa.int64(),
        "event_type": pa.string(),
    }
    return types, rows + [(3, timestamps[2], 7, "click")] * 55


def _make_orders(rng):
    rows = [
        (
            key,
            rng.choice([7, None, rng.randrange(12), rng.randrange(12)]),
            rng.choice(["F", "O", "P", "f", "F ", None]),
            rng.choice(
                [0.0, 99_999.99, 1e5, -0.5, 9.9e14, 1e15, -1e15, NAN, INF, None]
            ),
            rng.choice(
                [None, *(datetime(1996, month, 30, 23) for month in (3, 6, 12))]
            ),
            rng.choice(["1-URGENT", "5-LOW", "23", " 2", "\u0663-MEDIUM", "", None]),
        )
        for key in range(100)
    ]
    types = {
        "o_orderkey": pa.int64(),
        "o_custkey": pa.int64(),
        "o_orderstatus": pa.string(),
    }
    types |= {
        "o_totalprice": pa.float64(),
        "o_orderdate": pa.timestamp("us"),
        "o_orderpriority": pa.string(),
    }
    return types, rows


def _make_wide_parts(rng, value_type, values, length_types):
    columns = [
        "pre_pterm_2",
        "pre_pterm_10",
        "pre_util_0",
        "enc_paym_1_0",
        "enc_paym_1_1",
        "enc_paym_10_0",
    ]
    eligible_columns = rng.sample(columns, 5)
    rows = []
    for name in FILES:
        file_columns = rng.sample(eligible_columns, rng.randrange(5))
        for id_ in rng.sample(IDS, 6):
            row = [
                rng.choice([None, *values]) if column in file_columns else None
                for column in columns
            ]
            rows.append(
                (id_, *row, *(rng.choice([None, 3]) for _ in length_types), name)
            )
    return {"id": pa.int64()} | dict.fromkeys(columns, value_type) | length_types | {
        "file_name": pa.string()
    }, rows
