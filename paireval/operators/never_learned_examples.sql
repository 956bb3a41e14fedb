-- Validation examples that no checkpoint of any run predicts right, and the label most of them prefer.
WITH scored AS (
    SELECT DISTINCT d.run_id, d.step, d.example_id, p.dataset_id, p.premise, p.hypothesis, p.label AS gold,
           list_position(d.logits, list_max(d.logits)) - 1 AS pred
    FROM predictions d JOIN pairs p ON p.pair_id = d.example_id
    WHERE d.split = 'validation' AND p.label IN (0, 1, 2)
),
wrong AS (
    SELECT example_id, count(*) AS n_scored FROM scored GROUP BY example_id HAVING count(*) FILTER (WHERE gold = pred) = 0
),
votes AS (
    SELECT example_id, dataset_id, premise, hypothesis, gold, pred, count(*) AS n FROM scored GROUP BY ALL
)
SELECT v.example_id, v.dataset_id, v.premise, v.hypothesis, v.gold::INT AS gold_label, w.n_scored::BIGINT AS n_scored,
       v.pred::INT AS suggested_label, v.n / w.n_scored AS agreement
FROM votes v JOIN wrong w USING (example_id)
QUALIFY row_number() OVER (PARTITION BY v.example_id ORDER BY v.n DESC, v.pred) = 1
