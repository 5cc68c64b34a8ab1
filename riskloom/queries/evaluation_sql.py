"""Reference DuckDB SQL for the exact queries in ``evaluation``."""

from riskloom.queries.common_sql import ROW_LOSS, SCORED, auc, lengths

_FOLD_AUCS = auc(SCORED, "candidate_id, fold")

DECISIONS = """
    SELECT id, candidate_id, fold, CASE WHEN proba[2] BETWEEN 0 AND 1 THEN proba[2] END AS probability,
        (probability > 0.5)::INT AS target_pred
    FROM fold_predictions
"""

PREDICTION_COUNTS = f"""
    WITH counted AS (
        SELECT candidate_id, target_pred, count(*) AS n_rows FROM ({DECISIONS})
        WHERE candidate_id IS NOT NULL AND target_pred IS NOT NULL GROUP BY ALL
    )
    SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY candidate_id) AS fraction,
        row_number() OVER (PARTITION BY candidate_id ORDER BY n_rows DESC, target_pred)::INT AS position
    FROM counted
"""

FOLD_AUCS = f"SELECT * FROM {_FOLD_AUCS}"

ROC_CURVES = f"""
    WITH counted AS (
        SELECT DISTINCT candidate_id, dense_rank() OVER downwards AS point, score AS threshold,
            (sum(flag) OVER downwards)::BIGINT AS tp, (sum(1 - flag) OVER downwards)::BIGINT AS fp
        FROM {SCORED} WINDOW downwards AS (PARTITION BY candidate_id ORDER BY score DESC)
    )
    SELECT *, tp / nullif(max(tp) OVER (PARTITION BY candidate_id), 0) AS tpr,
        fp / nullif(max(fp) OVER (PARTITION BY candidate_id), 0) AS fpr
    FROM counted
"""

LOG_LOSSES = f"""
    WITH sized AS (
        SELECT *, {ROW_LOSS} AS loss, count(*) OVER (PARTITION BY candidate_id, fold, flag) AS class_size
        FROM {SCORED}
    )
    SELECT candidate_id, fold, count(*) AS n_rows, avg(loss) AS log_loss,
        sum(loss / class_size) / sum(1 / class_size) AS balanced_log_loss
    FROM sized GROUP BY candidate_id, fold
"""

CUTOFF_SWEEP = f"""
    WITH decided AS (
        SELECT *, score > cutoff_pct / 100 AS is_rejected
        FROM (SELECT *, unnest(range(5, 100, 5))::INT AS cutoff_pct FROM {SCORED})
    )
    SELECT candidate_id, cutoff_pct,
        count(*) FILTER (is_rejected AND flag = 1) AS tp, count(*) FILTER (is_rejected AND flag = 0) AS fp,
        count(*) FILTER (NOT is_rejected AND flag = 1) AS fn,
        count(*) FILTER (NOT is_rejected AND flag = 0) AS tn,
        fn / nullif(fn + tn, 0) AS approved_default_rate
    FROM decided GROUP BY candidate_id, cutoff_pct
"""

AUC_BY_HISTORY_LENGTH = f"""
    WITH banded AS (
        SELECT *, CASE
            WHEN history_length >= 10 THEN '10+' WHEN history_length >= 5 THEN '5-9'
            WHEN history_length >= 2 THEN '2-4' WHEN history_length = 1 THEN '1' ELSE 'none' END AS band
        FROM {SCORED} LEFT JOIN {lengths("credit_history")} USING (id)
    )
    SELECT * FROM {auc("banded", "candidate_id, band")}
"""

SCORER_RANKINGS = f"""
    WITH per_fold AS (
        SELECT 'auc' AS scorer, candidate_id, auc AS result FROM {_FOLD_AUCS}
        UNION ALL
        SELECT 'neg_label_auc', candidate_id, -auc FROM {auc(SCORED, "candidate_id, fold", "score > 0.5")}
        UNION ALL
        SELECT 'neg_log_loss', candidate_id, -avg({ROW_LOSS}) FROM {SCORED} GROUP BY candidate_id, fold
    )
    SELECT scorer, candidate_id, avg(result) AS value, row_number() OVER (
        PARTITION BY scorer ORDER BY round(avg(result), 9) DESC NULLS LAST, candidate_id
    )::INT AS position
    FROM per_fold GROUP BY scorer, candidate_id
"""

MEAN_AUCS = f"SELECT candidate_id, avg(auc) AS mean_auc, count(auc) AS n_folds FROM {_FOLD_AUCS} GROUP BY ALL"

BEST_CANDIDATES = f"""
    SELECT family, candidate_id, mean_auc, n_folds, max_depth, l2, num_leaves, learning_rate
    FROM ({MEAN_AUCS}) JOIN model_candidates USING (candidate_id) WHERE n_folds > 0
    QUALIFY row_number() OVER (PARTITION BY family ORDER BY round(mean_auc, 9) DESC, candidate_id) = 1
"""

CV_REPORT = f"""
    SELECT candidate_id, family,
        max(auc) FILTER (fold = 1) AS fold_1, max(auc) FILTER (fold = 2) AS fold_2,
        max(auc) FILTER (fold = 3) AS fold_3, max(auc) FILTER (fold = 4) AS fold_4,
        max(auc) FILTER (fold = 5) AS fold_5, avg(auc) FILTER (fold BETWEEN 1 AND 5) AS mean_auc
    FROM model_candidates LEFT JOIN {_FOLD_AUCS} USING (candidate_id) GROUP BY candidate_id, family
"""

STOPPING_POINTS = """
    WITH points AS (
        SELECT run_id, candidate_id, fold, patience, iter, max(valid_auc) AS auc
        FROM curve_points JOIN model_candidates USING (candidate_id)
        WHERE valid_auc BETWEEN 0 AND 1 AND NOT isnan(valid_auc) GROUP BY ALL
    ), marked AS (
        SELECT *, auc > coalesce(max(auc) OVER (
            PARTITION BY run_id, candidate_id, fold ORDER BY iter
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ), -1) AS improves FROM points
    ), waited AS (
        SELECT *, iter::BIGINT - max(iter) FILTER (improves) OVER (
            PARTITION BY run_id, candidate_id, fold ORDER BY iter
        ) AS wait FROM marked
    ), stopped AS (
        SELECT *, min(iter) FILTER (NOT improves AND wait >= patience) OVER (
            PARTITION BY run_id, candidate_id, fold
        ) AS stop_iteration FROM waited
    )
    SELECT run_id, candidate_id, fold, max(iter) AS best_iteration, max(auc) AS best_auc, stop_iteration,
        max(iter)::BIGINT + 1 AS n_trees
    FROM stopped WHERE improves AND (stop_iteration IS NULL OR iter < stop_iteration)
    GROUP BY run_id, candidate_id, fold, stop_iteration
"""

RUN_SUMMARIES = f"""
    WITH runs AS (
        SELECT run_id, candidate_id, family, count(*) AS n_folds, avg(best_auc) AS mean_auc,
            round_even(avg(best_iteration), 0)::INT AS mean_best_iteration
        FROM ({STOPPING_POINTS}) JOIN model_candidates USING (candidate_id) GROUP BY ALL
    )
    SELECT *, mean_best_iteration::BIGINT + 1 AS n_trees, row_number() OVER (
        PARTITION BY family ORDER BY round(mean_auc, 9) DESC, run_id, candidate_id
    ) = 1 AS is_best
    FROM runs
"""

MEAN_CURVES = """
    WITH curves AS (
        SELECT candidate_id, iter,
            avg(train_logloss) FILTER (isfinite(train_logloss)) AS train_logloss,
            avg(valid_logloss) FILTER (isfinite(valid_logloss)) AS valid_logloss,
            avg(valid_auc) FILTER (isfinite(valid_auc)) AS valid_auc
        FROM curve_points GROUP BY candidate_id, iter, run_id, fold
    )
    SELECT candidate_id, iter, count(*) AS n_curves, avg(train_logloss) AS train_logloss,
        avg(valid_logloss) AS valid_logloss, avg(valid_auc) AS valid_auc
    FROM curves GROUP BY candidate_id, iter
"""
