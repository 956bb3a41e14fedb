-- Validation accuracy (fraction), macro F1 over seen classes and mean loss per checkpoint.
WITH distinct_predictions AS (
    SELECT DISTINCT run_id, step, split, example_id, logits FROM predictions WHERE split = 'validation'
),
scored AS (
    SELECT d.run_id, d.step, p.label::INTEGER AS gold,
           list_position(d.logits, list_max(d.logits)) - 1 AS pred,
           list_max(d.logits) + ln(list_sum(list_transform(d.logits, lambda x: exp(x - list_max(d.logits)))))
               - d.logits[p.label + 1] AS loss
    FROM distinct_predictions d JOIN pairs p ON p.pair_id = d.example_id
    WHERE p.label IN (0, 1, 2)
),
classes AS (SELECT unnest([0, 1, 2]) AS c),
per_class AS (
    SELECT s.run_id, s.step, classes.c,
           count(*) FILTER (WHERE s.gold = classes.c AND s.pred = classes.c) AS tp,
           count(*) FILTER (WHERE s.gold = classes.c) AS support,
           count(*) FILTER (WHERE s.pred = classes.c) AS predicted
    FROM scored s, classes
    GROUP BY ALL
),
macro AS (
    SELECT run_id, step, avg(CASE WHEN support + predicted > 0 THEN 2.0 * tp / (support + predicted) END) AS macro_f1
    FROM per_class GROUP BY ALL
),
recomputed AS (
    SELECT s.run_id, s.step, count(*) AS n_examples,
           count(*) FILTER (WHERE s.gold = s.pred) / count(*) AS accuracy,
           any_value(m.macro_f1) AS macro_f1, avg(s.loss) AS loss
    FROM scored s JOIN macro m USING (run_id, step)
    GROUP BY s.run_id, s.step
)
SELECT run_id, step, n_examples::BIGINT AS n_examples, accuracy, macro_f1, loss FROM recomputed
