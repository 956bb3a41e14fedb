-- Accuracy per run, checkpoint, benchmark split and genre of the pair (null genre kept).
WITH distinct_predictions AS (
    SELECT DISTINCT run_id, step, split, example_id, logits FROM predictions WHERE split <> 'native'
),
scored AS (
    SELECT d.run_id, d.step, d.split, p.genre, p.label AS gold, list_position(d.logits, list_max(d.logits)) - 1 AS pred
    FROM distinct_predictions d JOIN pairs p ON p.pair_id = d.example_id
    WHERE p.label IN (0, 1, 2)
)
SELECT run_id, step, split, genre, count(*)::BIGINT AS n_examples,
       100.0 * count(*) FILTER (WHERE gold = pred) / count(*) AS accuracy
FROM scored GROUP BY ALL
