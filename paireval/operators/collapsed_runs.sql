-- Groups whose most predicted class (smallest on ties) covers at least 90% of their rows.
WITH distinct_predictions AS (
    SELECT DISTINCT run_id, step, split, example_id, logits FROM predictions
),
predicted AS (
    SELECT run_id, step, split, list_position(logits, list_max(logits)) - 1 AS pred FROM distinct_predictions
),
counts AS (SELECT run_id, step, split, pred, count(*) AS n FROM predicted GROUP BY ALL),
ranked AS (
    SELECT *, sum(n) OVER (PARTITION BY run_id, step, split) AS total,
           row_number() OVER (PARTITION BY run_id, step, split ORDER BY n DESC, pred) AS rn
    FROM counts
)
SELECT run_id, step, split, pred::INTEGER AS top_label, n / total AS top_share, total::BIGINT AS n_rows
FROM ranked WHERE rn = 1 AND n / total >= 0.9
