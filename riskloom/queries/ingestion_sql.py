"""DuckDB reference SQL for the queries in ``ingestion``."""

from riskloom.queries.common_sql import (
    FEATURE_LIST,
    SAVED_CELLS,
    LATEST_UPDATES,
    cells,
    lengths,
    profiles,
    vocabulary,
)

HISTORY_FILE_RANGE = """
    SELECT file_name, id, rn, pre_since_opened, pre_since_confirmed, pre_pterm, pre_fterm
    FROM credit_history WHERE file_name IN (
        SELECT DISTINCT file_name FROM credit_history WHERE starts_with(file_name, 'train')
        ORDER BY file_name LIMIT 4 OFFSET 1
    )
"""

PART_COLUMN_COVERAGE = f"""
    WITH loans AS (SELECT * FROM credit_history WHERE id IS NOT NULL),
    files AS (SELECT file_name, count(DISTINCT id) AS n_ids FROM loans GROUP BY ALL),
    held AS (
        SELECT file_name, concat(feature, '_', category) AS column_name,
            count(DISTINCT id) AS n_holders, count(*) AS n
        FROM {cells("loans")} GROUP BY ALL
    )
    SELECT column_name, count(*) AS n_files, ((SELECT sum(n_ids) FROM files) - sum(n_ids))::BIGINT AS n_missing,
        sum(n_holders)::BIGINT AS n_nonzero, sum(n)::BIGINT AS total
    FROM held JOIN files USING (file_name) GROUP BY column_name
"""

_PARSED_LINES = r"""(
    WITH split AS (
        SELECT *, ' ' || chr(9) || chr(13) AS white_space,
            [regexp_replace(trim(field, white_space), '^"(.*)"$', '\1') FOR field IN string_split(line, ',')]
                AS fields
        FROM target_lines WHERE line_no <> 1
    ), numbered AS (
        SELECT *, [
            CASE WHEN regexp_full_match(field, '[0-9]{1,18}(\.0)?') THEN split_part(field, '.', 1)::BIGINT END
            FOR field IN fields
        ] AS numbers FROM split
    ), checked AS (
        SELECT *, len(numbers) = 2 AND numbers[1] IS NOT NULL AND numbers[2] IN (0, 1) AS is_ok FROM numbered
    )
    SELECT file_name, line_no, received_at,
        CASE WHEN is_ok THEN numbers[1] END AS id, CASE WHEN is_ok THEN numbers[2]::INT END AS flag,
        CASE WHEN is_ok THEN 'ok' WHEN trim(line, white_space) = '' THEN 'blank' ELSE 'bad' END AS status
    FROM checked
)"""

LABEL_LINES = f"SELECT * EXCLUDE (received_at) FROM {_PARSED_LINES}"

SAVED_VECTORS = f"""
    SELECT row_index, id, list(value ORDER BY place) AS features, flag FROM {SAVED_CELLS} GROUP BY ALL
"""

VALIDATION_RESULTS_PER_FILE = f"""
    WITH screened AS (
        SELECT file_name, id, rn, CASE
            WHEN id IS NULL THEN 'null_id'
            WHEN rn IS NULL OR rn < 1 THEN 'bad_rn'
            WHEN row_number() OVER (PARTITION BY id, rn, {FEATURE_LIST} ORDER BY file_name) > 1 THEN 'repeated'
        END AS fault FROM credit_history
    ), counted AS (
        SELECT *, count(*) FILTER (fault IS NULL) OVER (PARTITION BY id, rn) AS n_left FROM screened
    )
    SELECT file_name, count(*) AS n_rows,
        count(*) FILTER (fault = 'null_id') AS n_null_id,
        count(*) FILTER (fault = 'bad_rn') AS n_bad_rn,
        count(*) FILTER (fault = 'repeated') AS n_repeated,
        count(*) FILTER (fault IS NULL AND n_left > 1) AS n_conflicting,
        count(*) FILTER (fault IS NULL AND n_left = 1) AS n_accepted
    FROM counted GROUP BY file_name
"""

_MERGED = f"""(
    WITH winners AS {LATEST_UPDATES}
    SELECT id, rn, {FEATURE_LIST}, 'kept' AS action, NULL::BIGINT AS update_id
    FROM credit_history ANTI JOIN winners USING (id, rn)
    UNION ALL
    SELECT id, rn, {FEATURE_LIST}, 'updated', update_id FROM winners SEMI JOIN credit_history USING (id, rn)
    UNION ALL
    SELECT id, rn, {FEATURE_LIST}, 'inserted', update_id FROM winners ANTI JOIN credit_history USING (id, rn)
)"""

MERGED_HISTORY = (
    f"SELECT id, rn, [{FEATURE_LIST}] AS features, action, update_id FROM {_MERGED}"
)

MERGED_LABELS = f"""
    WITH delivered AS (
        SELECT id, flag FROM {_PARSED_LINES} WHERE status = 'ok'
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC, file_name DESC, line_no DESC) = 1
    )
    SELECT id, coalesce(delivered.flag, known.flag) AS flag, known.flag AS previous_flag, CASE
        WHEN known.id IS NULL THEN 'inserted'
        WHEN delivered.id IS NOT NULL AND delivered.flag IS DISTINCT FROM known.flag THEN 'changed'
        ELSE 'unchanged' END AS action
    FROM credit_target AS known FULL JOIN delivered USING (id)
"""

REFRESHED_PROFILES = (
    f"SELECT * FROM {profiles(_MERGED)} WHERE id IN (SELECT id FROM {LATEST_UPDATES})"
)

FILE_FEATURE_PROFILE = f"""
    WITH counted AS (
        SELECT file_name, feature, category, count(*) AS n
        FROM credit_history UNPIVOT INCLUDE NULLS (category FOR feature IN ({FEATURE_LIST})) GROUP BY ALL
    ), spread AS (
        SELECT feature, category, count(*) AS n_files FROM counted GROUP BY ALL
    )
    SELECT file_name, feature, sum(n)::BIGINT AS n_rows,
        coalesce(sum(n) FILTER (category IS NULL), 0)::BIGINT AS n_null,
        count(category) AS n_values, count(*) FILTER (n_files = 1) AS n_only_here,
        min(category) AS min_value, max(category) AS max_value,
        first(category ORDER BY n DESC, category) FILTER (category IS NOT NULL) AS top_value
    FROM counted LEFT JOIN spread USING (feature, category) GROUP BY file_name, feature
"""

LABEL_COVERAGE = """
    WITH histories AS (
        SELECT id, count(*) AS n, count(DISTINCT file_name) AS files
        FROM credit_history WHERE id IS NOT NULL GROUP BY id
    )
    SELECT id, coalesce(n, 0) AS n_rows, coalesce(files, 0) AS n_files, flag, CASE
        WHEN n IS NULL THEN 'no_history'
        WHEN credit_target.id IS NULL THEN 'no_label'
        WHEN flag IS NULL OR flag NOT IN (0, 1) THEN 'bad_label'
        ELSE 'usable' END AS status
    FROM histories FULL JOIN credit_target USING (id)
"""

VOCABULARY_DRIFT = f"""
    WITH sides AS (
        SELECT id, feature, category, true AS is_training FROM {cells("credit_history")}
        UNION ALL SELECT id, feature, category, false FROM {cells("scoring_history")}
    ), counted AS (
        SELECT feature, category, count(*) FILTER (is_training) AS train_rows,
            count(*) FILTER (NOT is_training) AS scoring_rows,
            count(DISTINCT id) FILTER (NOT is_training) AS scoring_ids
        FROM sides WHERE id IS NOT NULL GROUP BY ALL
    )
    SELECT feature, category, train_rows, scoring_rows,
        train_rows / nullif(sum(train_rows) OVER (PARTITION BY feature), 0) AS train_fraction,
        scoring_rows / nullif(sum(scoring_rows) OVER (PARTITION BY feature), 0) AS scoring_fraction,
        scoring_ids,
        CASE WHEN train_rows = 0 THEN 'unseen' WHEN scoring_rows = 0 THEN 'absent' ELSE 'shared' END AS status
    FROM counted
"""

EXPORTED_PARTS = f"""
    WITH owners AS (SELECT id, min(file_name) AS part FROM credit_history WHERE id IS NOT NULL GROUP BY id),
    held AS (SELECT * FROM {profiles("credit_history")} JOIN {vocabulary("credit_history")} USING (feature, category)),
    layouts AS (SELECT DISTINCT part, slot FROM held JOIN owners USING (id)),
    filled AS (
        SELECT id, list(coalesce(cnt, 0) ORDER BY slot) AS counts, list(coalesce(share, 0) ORDER BY slot) AS shares
        FROM owners JOIN layouts USING (part) LEFT JOIN held USING (id, slot) GROUP BY id
    )
    SELECT id, part, coalesce(counts, []) AS counts, coalesce(shares, []) AS shares, history_length
    FROM owners LEFT JOIN filled USING (id) JOIN {lengths("credit_history")} USING (id)
"""


def _filled_cells(table: str) -> str:
    """Return SQL that collects each row into a list, dropping all-null columns and replacing null and NaN with 0."""
    return f"""(
        WITH lists AS (
            SELECT id, file_name,
                list_value(*COLUMNS(lambda name: name NOT IN ('id', 'file_name', 'history_length')))::DOUBLE[] AS cells
            FROM {table}
        ),
        long AS (SELECT id, file_name, unnest(cells) AS cell, generate_subscripts(cells, 1) AS place FROM lists),
        marked AS (SELECT *, count(cell) OVER (PARTITION BY place) > 0 AS is_held FROM long)
        SELECT id, file_name, list(if(NOT isnan(cell), cell, 0) ORDER BY place) FILTER (is_held) AS cells
        FROM marked GROUP BY id, file_name
    )"""


ASSEMBLED_PARTS = f"""
    WITH shares AS (
        SELECT id, list_append(cells, coalesce(history_length, 0)) AS cells
        FROM {_filled_cells("share_parts")} JOIN share_parts USING (id, file_name)
    )
    SELECT id, flag, list_concat(counts.cells, shares.cells) AS features
    FROM {_filled_cells("count_parts")} AS counts JOIN shares USING (id) JOIN credit_target USING (id)
"""
