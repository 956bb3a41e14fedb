-- Per dataset, the 20000 train rows with the smallest pair_id.
WITH ranked AS (
    SELECT pair_id, dataset_id, premise, hypothesis, label,
           row_number() OVER (PARTITION BY dataset_id ORDER BY pair_id) AS rn
    FROM pairs WHERE split = 'train'
)
SELECT pair_id, dataset_id, premise, hypothesis, label FROM ranked WHERE rn <= 20000
