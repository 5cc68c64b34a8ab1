"""Shared DuckDB SQL fragments for the reference queries, written for readability over performance."""

from __future__ import annotations

from riskloom.schema import CREDIT_FEATURES

FEATURE_LIST = ", ".join(CREDIT_FEATURES)

KNOWN_LABELS = "(SELECT id, flag FROM credit_target WHERE flag IN (0, 1))"

TRAINABLE_LABELS = (
    f"(SELECT * FROM {KNOWN_LABELS} WHERE id IN (SELECT id FROM credit_history))"
)


def weighted_rows(table: str, exponent: float = 1.4) -> str:
    """Build SQL for rows with a non-null id, adding history length and raw and normalized weights scaled by 10,000."""
    return f"""(
        WITH lengths AS (
            SELECT *, max(rn) OVER (PARTITION BY id) AS history_length FROM {table} WHERE id IS NOT NULL
        ), weights AS (
            SELECT *, CASE WHEN rn >= 1
                THEN round_even(pow(rn / history_length, {exponent}::DOUBLE) * 10000, 0) ELSE 0
                END::BIGINT AS weight
            FROM lengths
        ), totals AS (
            SELECT *, sum(weight) OVER (PARTITION BY id) AS total FROM weights
        )
        SELECT *, CASE WHEN total > 0 THEN round_even(weight * 10000 / total, 0) ELSE 0 END::BIGINT AS portion
        FROM totals
    )"""


def cells(relation: str, features: str = FEATURE_LIST) -> str:
    """Build SQL that unpivots features to one row per input row and non-null feature."""
    return f"(SELECT * FROM {relation} UNPIVOT (category FOR feature IN ({features})))"


def profiles(table: str, features: str = FEATURE_LIST) -> str:
    return f"""(
        SELECT id, feature, category, count(*) AS cnt, sum(portion) / 10000 AS share, history_length
        FROM {cells(weighted_rows(table), features)} GROUP BY ALL
    )"""


def lengths(table: str) -> str:
    return f"""(
        SELECT id, count(*) AS n_rows, coalesce(max(rn), 0) AS history_length
        FROM {table} WHERE id IS NOT NULL GROUP BY id
    )"""


def vocabulary(table: str) -> str:
    return f"""(
        SELECT feature, category,
            (row_number() OVER (ORDER BY list_position({list(CREDIT_FEATURES)}, feature), category) - 1)::INT
                AS slot,
            concat(feature, '_', category, '_x') AS count_column,
            concat(feature, '_', category, '_y') AS share_column,
            count(*) AS n_rows
        FROM {cells(table)} WHERE id IS NOT NULL GROUP BY feature, category
    )"""


def matrix_columns(table: str) -> str:
    """Build SQL for the matrix column names derived from the table's vocabulary, with ``place`` as the sort key."""
    return f"""(
        WITH terms AS {vocabulary(table)}
        SELECT count_column AS column_name, [0, slot] AS place FROM terms
        UNION ALL SELECT share_column, [1, slot] FROM terms
        UNION ALL SELECT 'history_length', [2, 0]
    )"""


def sparse_cells(table: str) -> str:
    """Build SQL for each id's sparse matrix cells: counts and shares of its observed categories, plus history length."""
    return f"""(
        WITH held AS {profiles(table)}
        SELECT id, concat(feature, '_', category, '_x') AS column_name, cnt::DOUBLE AS value FROM held
        UNION ALL SELECT id, concat(feature, '_', category, '_y'), share FROM held
        UNION ALL SELECT id, 'history_length', history_length FROM {lengths(table)}
    )"""


def dense_cells(table: str, columns: str) -> str:
    """Build SQL for one cell per id and column in ``columns``, filling missing values with zero."""
    return f"""(
        WITH grid AS (
            SELECT id, unnest(
                (SELECT list(struct_pack(column_name, place)) FROM {columns}), max_depth := 2
            ) FROM {lengths(table)}
        )
        SELECT id, column_name, place, coalesce(value, 0) AS value
        FROM grid LEFT JOIN {sparse_cells(table)} USING (id, column_name)
    )"""


SAVED_COLUMNS = """(
    SELECT column_name, cid AS place FROM (SELECT cid, name AS column_name FROM pragma_table_info('saved_matrix'))
    WHERE column_name NOT IN ('row_index', 'id', 'flag')
)"""

SAVED_CELLS = f"""(
    SELECT row_index, id, CASE WHEN flag IN (0, 1) THEN flag::INT END AS flag, column_name, place,
        CASE WHEN NOT isnan(value) THEN value END AS value
    FROM saved_matrix
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_index, id, flag))))
    JOIN {SAVED_COLUMNS} USING (column_name)
)"""

LATEST_UPDATES = """(
    SELECT * FROM history_updates WHERE id IS NOT NULL AND rn IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, rn ORDER BY reported_at DESC NULLS LAST, update_id DESC) = 1
)"""

SCORED = f"""(
    SELECT id, candidate_id, fold, proba[2] AS score, flag
    FROM fold_predictions JOIN {KNOWN_LABELS} USING (id)
    WHERE proba[2] BETWEEN 0 AND 1 AND candidate_id IS NOT NULL AND fold IS NOT NULL
)"""

ROW_LOSS = "-ln(greatest(CASE flag WHEN 1 THEN score ELSE 1 - score END, 1e-15))"


def auc(relation: str, group_by: str, score: str = "score") -> str:
    """Build SQL for the AUC per group using the rank-sum formula, assigning tied scores their mean rank."""
    return f"""(
        WITH ranked AS (
            SELECT {group_by}, flag, rank() OVER (PARTITION BY {group_by} ORDER BY {score})
                + (count(*) OVER (PARTITION BY {group_by}, {score}) - 1) / 2 AS mean_rank
            FROM {relation}
        )
        SELECT {group_by}, count(*) FILTER (flag = 1) AS n_pos, count(*) FILTER (flag = 0) AS n_neg,
            (sum(mean_rank) FILTER (flag = 1) - n_pos * (n_pos + 1) / 2) / nullif(n_pos * n_neg, 0) AS auc
        FROM ranked GROUP BY {group_by}
    )"""
