-- Per run: evaluations, best step, epoch and accuracy, last step.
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
),
ranked AS (
    SELECT run_id, step, epoch, eval_accuracy,
           row_number() OVER (PARTITION BY run_id ORDER BY eval_accuracy DESC, step) AS rn,
           count(*) OVER (PARTITION BY run_id) AS n_evaluations,
           max(step) OVER (PARTITION BY run_id) AS last_step
    FROM curve
)
SELECT run_id, n_evaluations::BIGINT AS n_evaluations, step AS best_step, epoch AS best_epoch,
       eval_accuracy AS best_accuracy, last_step
FROM ranked WHERE rn = 1
