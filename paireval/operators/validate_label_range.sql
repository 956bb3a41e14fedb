-- Distinct labels outside 0..2 (null included) per dataset and split.
SELECT dataset_id, split, label AS bad_label, count(*)::BIGINT AS n_rows
FROM pairs
WHERE label IS NULL OR label NOT IN (0, 1, 2)
GROUP BY ALL
