"""Reference DuckDB SQL for the queries in ``features``."""

from riskloom.queries.common_sql import (
    KNOWN_LABELS,
    SAVED_COLUMNS,
    dense_cells,
    cells,
    sparse_cells,
    lengths,
    matrix_columns,
    profiles,
    vocabulary,
    weighted_rows,
)

CATEGORY_VOCABULARY = f"SELECT * FROM {vocabulary('credit_history')}"

LOAN_INDICATORS = f"""
    WITH loans AS MATERIALIZED (SELECT *, row_number() OVER () AS loan FROM credit_history WHERE id IS NOT NULL),
    terms AS {vocabulary("credit_history")},
    slots AS (
        SELECT loan, list(slot ORDER BY slot) AS ones
        FROM {cells("loans")} JOIN terms USING (feature, category) GROUP BY loan
    )
    SELECT id, rn, (SELECT count(*) FROM terms)::INT AS width, coalesce(ones, []) AS ones
    FROM loans LEFT JOIN slots USING (loan)
"""

HISTORY_LENGTHS = f"SELECT * FROM {lengths('credit_history')}"

ROW_WEIGHTS = f"""
    SELECT id, rn, history_length, weight / 10000 AS weight, portion / 10000 AS portion
    FROM {weighted_rows("credit_history")}
"""

HISTORY_TOTALS = f"""
    SELECT id, count(*) AS n_rows, count(DISTINCT rn) AS n_positions, history_length,
        sum(weight) / 10000 AS weight_total, sum(portion) / 10000 AS portion_total
    FROM {weighted_rows("credit_history")} GROUP BY id, history_length
"""

COUNT_PROFILES = f"""
    SELECT id, feature, category, count(*) AS cnt FROM {cells("credit_history")}
    WHERE id IS NOT NULL GROUP BY ALL
"""

RECENCY_PROFILES = f"SELECT * EXCLUDE (cnt) FROM {profiles('credit_history')}"

LABELLED_CELLS = f"""
    SELECT id, column_name, value, flag
    FROM {sparse_cells("credit_history")} JOIN credit_target USING (id) WHERE value <> 0
"""

APPLICANT_CELLS = f"""
    SELECT id, column_name, value FROM {dense_cells("scoring_history", matrix_columns("scoring_history"))}
"""

TRAINING_MATRIX = f"""
    SELECT id, feature, category, cnt, share, coalesce(history_length, 0) AS history_length, flag
    FROM {profiles("credit_history")} JOIN credit_target USING (id)
"""

SCORING_MATRIX = f"""
    SELECT id, feature, category, cnt, share, coalesce(history_length, 0) AS history_length
    FROM {profiles("scoring_history")} JOIN {vocabulary("credit_history")} USING (feature, category)
"""

LABELLED_VECTORS = f"""
    SELECT id, flag, list(value ORDER BY place) AS features
    FROM {dense_cells("credit_history", matrix_columns("credit_history"))} JOIN {KNOWN_LABELS} USING (id)
    GROUP BY id, flag
"""

ALIGNED_VECTORS = f"""
    SELECT id, list(value ORDER BY place) AS features
    FROM {dense_cells("scoring_history", SAVED_COLUMNS)} GROUP BY id
"""

FIRST_ALIGNED_VECTORS = f"""
    SELECT row_number() OVER (ORDER BY id)::INT AS position, id, features
    FROM ({ALIGNED_VECTORS}) ORDER BY id LIMIT 5
"""

EVENT_PROFILES = f"""
    WITH numbered AS (
        SELECT user_id AS id, event_type, row_number() OVER (
            PARTITION BY user_id ORDER BY ts NULLS FIRST, event_id NULLS FIRST, event_type NULLS FIRST
        ) AS rn
        FROM events
    )
    SELECT * EXCLUDE (feature) FROM {profiles("numbered", "event_type")}
"""
