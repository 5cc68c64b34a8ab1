"""DuckDB reference SQL for the final output of the queries in ``streams`` that do not use a model."""

from riskloom.queries import features_sql
from riskloom.queries.common_sql import (
    FEATURE_LIST,
    KNOWN_LABELS,
    ROW_LOSS,
    SCORED,
    LATEST_UPDATES,
    cells,
    lengths,
    profiles,
    vocabulary,
)

COUNT_PROFILES = features_sql.COUNT_PROFILES

APPLICANT_RECENCY_PROFILES = (
    f"SELECT * EXCLUDE (cnt) FROM {profiles('scoring_history')}"
)

TRAINABLE_BORROWERS = f"""
    SELECT id, flag, n_rows, history_length FROM {lengths("credit_history")} JOIN {KNOWN_LABELS} USING (id)
"""

LATEST_LOANS = f"""
    WITH versions AS (SELECT id, rn, count(DISTINCT update_id) AS n_versions FROM history_updates GROUP BY ALL)
    SELECT id, rn, update_id, reported_at, n_versions, [{FEATURE_LIST}] AS features
    FROM {LATEST_UPDATES} JOIN versions USING (id, rn)
"""

DAILY_UNSEEN_CATEGORIES = f"""
    SELECT make_timestamp(epoch_us(reported_at))::DATE AS report_day, feature, category,
        count(DISTINCT update_id) AS n_updates, min(received_at) AS first_received_at
    FROM {cells("history_updates")} ANTI JOIN {vocabulary("credit_history")} USING (feature, category)
    WHERE id IS NOT NULL AND reported_at IS NOT NULL GROUP BY ALL
"""

PREDICTION_METRICS = f"""
    SELECT candidate_id,
        count(*) FILTER (score > 0.5 AND flag = 1) AS tp, count(*) FILTER (score > 0.5 AND flag = 0) AS fp,
        count(*) FILTER (score <= 0.5 AND flag = 1) AS fn, count(*) FILTER (score <= 0.5 AND flag = 0) AS tn,
        avg({ROW_LOSS}) AS log_loss
    FROM {SCORED} GROUP BY candidate_id
"""
