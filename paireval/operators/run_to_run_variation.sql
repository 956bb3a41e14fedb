-- Spread of test accuracy among runs with the same dataset, model, learning rate and batch size.
WITH scored AS (
    SELECT DISTINCT d.run_id, d.step, d.example_id, p.label = list_position(d.logits, list_max(d.logits)) - 1 AS correct
    FROM predictions d JOIN pairs p ON p.pair_id = d.example_id
    WHERE d.split = 'test' AND p.label IN (0, 1, 2)
      AND d.step = (SELECT max(step) FROM predictions o WHERE o.run_id = d.run_id AND o.split = 'test')
),
tested AS (
    SELECT r.*, s.accuracy
    FROM runs r JOIN (
        SELECT run_id, 100.0 * count(*) FILTER (WHERE correct) / count(*) AS accuracy FROM scored GROUP BY run_id
    ) s USING (run_id)
),
repeats AS (
    SELECT a.dataset_id, a.model_name, a.learning_rate, a.batch_size, max(abs(a.accuracy - b.accuracy)) AS spread
    FROM tested a JOIN tested b USING (dataset_id, model_name, learning_rate, batch_size, seed)
    WHERE a.run_id < b.run_id GROUP BY ALL
)
SELECT dataset_id, model_name, learning_rate, batch_size, count(*)::BIGINT AS n_runs, count(DISTINCT seed)::BIGINT AS n_seeds,
       avg(accuracy) AS mean_accuracy, min(accuracy) AS lowest_accuracy, max(accuracy) AS highest_accuracy,
       arg_min(run_id, (accuracy, run_id)) AS lowest_run_id, any_value(spread) AS same_seed_spread
FROM tested LEFT JOIN repeats USING (dataset_id, model_name, learning_rate, batch_size)
GROUP BY dataset_id, model_name, learning_rate, batch_size
