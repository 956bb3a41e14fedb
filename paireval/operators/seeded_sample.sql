-- The first 3000 rows per dataset and split by MD5 of '42:<pair_id>', then pair_id.
WITH ranked AS (
    SELECT dataset_id, split, pair_id,
           row_number() OVER (PARTITION BY dataset_id, split ORDER BY md5('42:' || pair_id::VARCHAR), pair_id) AS rank
    FROM pairs
)
SELECT dataset_id, split, pair_id, rank::INTEGER AS rank FROM ranked WHERE rank <= 3000
