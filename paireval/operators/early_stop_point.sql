-- Early-stop point per run: the patience-th consecutive evaluation that does not
-- beat every earlier one, and the best evaluation up to it.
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
walked AS (
    SELECT c.run_id, c.step, c.eval_accuracy, r.patience,
           max(c.eval_accuracy) OVER (PARTITION BY c.run_id ORDER BY c.step
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_best
    FROM curve c LEFT JOIN runs r ON r.run_id = c.run_id
),
streaks AS (
    SELECT *, sum(CASE WHEN prior_best IS NULL OR eval_accuracy > prior_best THEN 1 ELSE 0 END)
                  OVER (PARTITION BY run_id ORDER BY step ROWS UNBOUNDED PRECEDING) AS streak
    FROM walked
),
counted AS (
    SELECT *, row_number() OVER (PARTITION BY run_id, streak ORDER BY step) - 1 AS stale FROM streaks
),
stops AS (
    SELECT run_id, any_value(patience) AS patience, min(step) FILTER (WHERE stale = patience) AS stop_step
    FROM counted GROUP BY run_id
),
best AS (
    SELECT c.run_id, c.step, c.eval_accuracy,
           row_number() OVER (PARTITION BY c.run_id ORDER BY c.eval_accuracy DESC, c.step) AS rn
    FROM counted c JOIN stops s ON s.run_id = c.run_id
    WHERE s.stop_step IS NULL OR c.step <= s.stop_step
)
SELECT s.run_id, s.patience, s.stop_step, b.step AS best_step, b.eval_accuracy AS best_accuracy
FROM stops s JOIN best b ON b.run_id = s.run_id AND b.rn = 1
