"""Reference DuckDB SQL for the exact queries in ``exploration``."""

from riskloom.queries.common_sql import (
    KNOWN_LABELS,
    TRAINABLE_LABELS,
    dense_cells,
    auc,
    cells,
    matrix_columns,
    weighted_rows,
)

CATEGORY_DEFAULT_RATES = f"""
    SELECT feature, category, count(DISTINCT id) AS n_ids, count(DISTINCT id) FILTER (flag = 1) AS n_defaults,
        n_defaults / n_ids AS default_rate,
        sum(portion * flag) / nullif(sum(portion), 0) AS recency_default_rate
    FROM {cells(weighted_rows("credit_history"))} JOIN {KNOWN_LABELS} USING (id) GROUP BY feature, category
"""

COLUMN_AUCS = f"""
    WITH loans AS (SELECT * FROM credit_history SEMI JOIN {KNOWN_LABELS} USING (id)),
    matrix AS (SELECT * FROM {dense_cells("loans", matrix_columns("loans"))} JOIN {KNOWN_LABELS} USING (id))
    SELECT column_name, auc FROM {auc("matrix", "column_name", "round(value, 4)")}
"""

_NORMALIZED_WEIGHTS_BY_EXPONENT = " UNION ALL ".join(
    f"SELECT {exponent}::DOUBLE AS exponent, * FROM {cells(weighted_rows('credit_history', exponent))}"
    for exponent in (0.7, 1.4, 2.8)
)

MEAN_SHARES_BY_EXPONENT = f"""
    WITH borrowers AS {TRAINABLE_LABELS}
    SELECT exponent, feature, category,
        sum(portion * flag) / 10000 / (SELECT nullif(sum(flag), 0) FROM borrowers) AS mean_share_default,
        sum(portion * (1 - flag)) / 10000 / (SELECT nullif(sum(1 - flag), 0) FROM borrowers) AS mean_share_other
    FROM ({_NORMALIZED_WEIGHTS_BY_EXPONENT}) JOIN borrowers USING (id) GROUP BY exponent, feature, category
"""
