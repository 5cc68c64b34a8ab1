"""DuckDB reference SQL for the queries in ``sampling`` that do not use random sampling."""

from riskloom.queries.common_sql import (
    KNOWN_LABELS,
    SAVED_CELLS,
    SAVED_COLUMNS,
    TRAINABLE_LABELS,
    vocabulary,
)

ORDERED_FOLDS = f"""
    SELECT id, flag, row_number() OVER (PARTITION BY flag ORDER BY id) AS class_rank,
        (1 + 3 * (class_rank - 1) // count(*) OVER (PARTITION BY flag))::INT AS fold
    FROM {KNOWN_LABELS}
"""

CLASS_WEIGHTS = f"""
    WITH sized AS (SELECT *, count(*) OVER (PARTITION BY flag) AS class_size FROM {KNOWN_LABELS})
    SELECT *, max(class_size) OVER () / class_size AS largest_class_weight,
        count(*) OVER () / (2 * class_size) AS balanced_weight
    FROM sized
"""

DATASET_SHAPES = f"""
    WITH sizes AS (SELECT count(*) AS n, (count(*) + 4) // 5 AS n_test FROM {TRAINABLE_LABELS}),
    datasets AS (
        SELECT 'train' AS dataset, n - n_test AS n_rows FROM sizes
        UNION ALL SELECT 'test', n_test FROM sizes
        UNION ALL SELECT 'scoring', count(DISTINCT id) FROM scoring_history
    )
    SELECT *, (SELECT 1 + 2 * count(*) FROM {vocabulary("credit_history")})::INT AS n_features FROM datasets
"""

MODE_FILLED_VECTORS = f"""
    WITH saved AS {SAVED_CELLS},
    counted AS (SELECT place, value, count(*) AS n FROM saved WHERE value IS NOT NULL GROUP BY ALL),
    modes AS (SELECT place, first(value ORDER BY n DESC, value) AS fill_value FROM counted GROUP BY place)
    SELECT row_index, id, list(coalesce(value, fill_value) ORDER BY place) AS features
    FROM saved LEFT JOIN modes USING (place) GROUP BY row_index, id
"""

ZERO_FILLED_VECTORS = f"""
    SELECT row_index, id, flag, list(coalesce(value, 0) ORDER BY place) AS features
    FROM {SAVED_CELLS} GROUP BY row_index, id, flag
"""

FOLD_FILL_VALUES = f"""
    WITH folded AS (
        SELECT column_name, value, 1 + 3 * (row_number() OVER (PARTITION BY place, flag ORDER BY row_index) - 1)
            // count(*) OVER (PARTITION BY place, flag) AS own_fold
        FROM {SAVED_CELLS} WHERE flag IS NOT NULL
    ), counted AS (
        SELECT fold, column_name, value,
            count(*) FILTER (own_fold <> fold) AS outside, count(*) FILTER (own_fold = fold) AS inside
        FROM (SELECT column_name, unnest([1, 2, 3]) AS fold FROM {SAVED_COLUMNS})
        LEFT JOIN folded USING (column_name) GROUP BY fold, column_name, value
    )
    SELECT fold, column_name, sum(outside)::BIGINT AS n_train, sum(inside)::BIGINT AS n_valid,
        first(value ORDER BY outside DESC, value) FILTER (value IS NOT NULL AND outside > 0) AS fill_value,
        coalesce(sum(inside) FILTER (value IS NULL), 0)::BIGINT AS n_missing
    FROM counted GROUP BY fold, column_name
"""
