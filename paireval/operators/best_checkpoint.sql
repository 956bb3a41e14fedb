-- Best evaluation per run (earliest step on ties), overall and among kept weights.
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
best AS (
    SELECT run_id, step, epoch, eval_accuracy,
           row_number() OVER (PARTITION BY run_id ORDER BY eval_accuracy DESC, step) AS rn
    FROM curve
),
kept AS (
    SELECT run_id, step, eval_accuracy,
           row_number() OVER (PARTITION BY run_id ORDER BY eval_accuracy DESC, step) AS rn
    FROM curve WHERE weights_kept
)
SELECT b.run_id, b.step AS best_step, b.epoch AS best_epoch, b.eval_accuracy AS best_accuracy,
       k.step AS kept_step, k.eval_accuracy AS kept_accuracy
FROM best b LEFT JOIN kept k ON k.run_id = b.run_id AND k.rn = 1
WHERE b.rn = 1
