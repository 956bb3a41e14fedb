-- Latest evaluation entry per run and step.
WITH evaluations AS (
    SELECT DISTINCT run_id, step, epoch, eval_accuracy, eval_macro_f1, eval_loss, weights_kept, logged_at
    FROM eval_log
    WHERE eval_accuracy IS NOT NULL
),
latest AS (
    SELECT *, row_number() OVER (
        PARTITION BY run_id, step
        ORDER BY logged_at DESC, epoch DESC, eval_accuracy DESC, eval_macro_f1 DESC, eval_loss DESC, weights_kept DESC
    ) AS rn
    FROM evaluations
),
curve AS (
    SELECT run_id, step, epoch, eval_accuracy, eval_macro_f1, eval_loss, weights_kept FROM latest WHERE rn = 1
)
SELECT * FROM curve
