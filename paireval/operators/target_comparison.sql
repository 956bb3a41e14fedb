-- Test accuracy per run and step against the dataset's published target.
WITH distinct_predictions AS (
    SELECT DISTINCT run_id, step, split, example_id, logits FROM predictions WHERE split = 'test'
),
scored AS (
    SELECT d.run_id, d.step, p.label AS gold, list_position(d.logits, list_max(d.logits)) - 1 AS pred
    FROM distinct_predictions d JOIN pairs p ON p.pair_id = d.example_id
    WHERE p.label IN (0, 1, 2)
),
accuracy AS (
    SELECT run_id, step, 100.0 * count(*) FILTER (WHERE gold = pred) / count(*) AS accuracy FROM scored GROUP BY ALL
)
SELECT a.run_id, a.step, r.dataset_id, a.accuracy, d.published_accuracy AS target, d.tolerance_points AS tolerance,
       a.accuracy - d.published_accuracy AS difference,
       abs(round(a.accuracy - d.published_accuracy, 9)) <= d.tolerance_points AS within_tolerance
FROM accuracy a JOIN runs r ON r.run_id = a.run_id JOIN datasets d ON d.dataset_id = r.dataset_id
WHERE d.published_accuracy IS NOT NULL
