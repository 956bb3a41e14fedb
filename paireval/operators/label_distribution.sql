-- Rows per dataset, split and class 0..2, zero counts included.
WITH groups AS (SELECT DISTINCT dataset_id, split FROM pairs),
classes AS (SELECT unnest([0, 1, 2]) AS label)
SELECT g.dataset_id, g.split, c.label::INTEGER AS label, count(p.pair_id)::BIGINT AS n_rows
FROM groups g CROSS JOIN classes c
LEFT JOIN pairs p ON p.dataset_id = g.dataset_id AND p.split = g.split AND p.label = c.label
GROUP BY ALL
