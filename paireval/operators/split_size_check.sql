-- Observed rows per dataset and split against the published size.
WITH observed AS (SELECT dataset_id, split, count(*) AS observed FROM pairs GROUP BY ALL),
expected AS (SELECT dataset_id, split, max(expected_rows) AS expected FROM expected_sizes GROUP BY ALL)
SELECT coalesce(o.dataset_id, e.dataset_id) AS dataset_id,
       coalesce(o.split, e.split) AS split,
       coalesce(o.observed, 0)::BIGINT AS observed,
       e.expected::BIGINT AS expected,
       CASE WHEN e.expected IS NULL THEN NULL ELSE coalesce(o.observed, 0) = e.expected END AS matches
FROM observed o FULL OUTER JOIN expected e ON o.dataset_id = e.dataset_id AND o.split = e.split
