-- Integrity audit per dataset: sizes, labels, script, empty texts, unique pairs, overlaps and a verdict.
WITH canonical AS (
    SELECT dataset_id, split, label, trim(regexp_replace(nfc_normalize(premise), '[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS p, trim(regexp_replace(nfc_normalize(hypothesis), '[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS h FROM pairs
),
split_names AS (SELECT unnest(['train', 'validation', 'test']) AS split),
grid AS (SELECT d.dataset_id, s.split FROM datasets d CROSS JOIN split_names s),
stats AS (
    SELECT dataset_id, split, count(*) AS n_rows,
           count(*) FILTER (WHERE label = 0) AS n0,
           count(*) FILTER (WHERE label = 1) AS n1,
           count(*) FILTER (WHERE label = 2) AS n2,
           count(*) FILTER (WHERE label IS NULL OR label NOT IN (0, 1, 2)) AS invalid,
           count(*) FILTER (WHERE p IS NULL OR p = '' OR h IS NULL OR h = '') AS empty,
           count(DISTINCT CASE WHEN p IS NOT NULL AND h IS NOT NULL THEN row(p, h) END) AS uniq
    FROM canonical GROUP BY ALL
),
script AS (
    SELECT c.dataset_id, c.split, round(avg((coalesce(CASE WHEN c.p IS NULL THEN NULL WHEN length(regexp_replace(c.p, '[^\p{L}]', '', 'g')) = 0 THEN 0.0 ELSE len(list_filter(string_split(regexp_replace(c.p, '[^\p{L}]', '', 'g'), ''), lambda ch: unicode(ch) BETWEEN d.script_lo AND d.script_hi)) / length(regexp_replace(c.p, '[^\p{L}]', '', 'g')) END, 0) + coalesce(CASE WHEN c.h IS NULL THEN NULL WHEN length(regexp_replace(c.h, '[^\p{L}]', '', 'g')) = 0 THEN 0.0 ELSE len(list_filter(string_split(regexp_replace(c.h, '[^\p{L}]', '', 'g'), ''), lambda ch: unicode(ch) BETWEEN d.script_lo AND d.script_hi)) / length(regexp_replace(c.h, '[^\p{L}]', '', 'g')) END, 0)) / 2) * 10000)::BIGINT AS script
    FROM canonical c JOIN datasets d ON d.dataset_id = c.dataset_id GROUP BY ALL
),
expected AS (SELECT dataset_id, split, max(expected_rows) AS expected_rows FROM expected_sizes GROUP BY ALL),
per_split AS (
    SELECT g.dataset_id, g.split, s.n_rows, s.n0, s.n1, s.n2, s.invalid, s.empty, s.uniq, e.expected_rows
    FROM grid g
    LEFT JOIN stats s ON s.dataset_id = g.dataset_id AND s.split = g.split
    LEFT JOIN expected e ON e.dataset_id = g.dataset_id AND e.split = g.split
),
distinct_pairs AS (
    SELECT DISTINCT dataset_id, split, p, h FROM canonical WHERE p IS NOT NULL AND h IS NOT NULL
),
split_pairs AS (
    SELECT * FROM (VALUES ('train', 'validation'), ('train', 'test'), ('validation', 'test')) AS t(split_a, split_b)
),
pair_overlaps AS (
    SELECT d.dataset_id, sp.split_a, sp.split_b,
           (SELECT count(*) FROM distinct_pairs a JOIN distinct_pairs b
              ON a.dataset_id = b.dataset_id AND a.p = b.p AND a.h = b.h
            WHERE a.dataset_id = d.dataset_id AND a.split = sp.split_a AND b.split = sp.split_b) AS overlap
    FROM datasets d CROSS JOIN split_pairs sp
),
checks AS (
    SELECT dataset_id, 'size' AS "check", split AS split_a, NULL::VARCHAR AS split_b,
           coalesce(n_rows, 0)::BIGINT AS observed, expected_rows::BIGINT AS expected,
           CASE WHEN expected_rows IS NULL THEN NULL ELSE coalesce(n_rows, 0) = expected_rows END AS passed
    FROM per_split
    UNION ALL SELECT dataset_id, 'label_0', split, NULL, coalesce(n0, 0)::BIGINT, NULL, NULL FROM per_split
    UNION ALL SELECT dataset_id, 'label_1', split, NULL, coalesce(n1, 0)::BIGINT, NULL, NULL FROM per_split
    UNION ALL SELECT dataset_id, 'label_2', split, NULL, coalesce(n2, 0)::BIGINT, NULL, NULL FROM per_split
    UNION ALL SELECT dataset_id, 'invalid_label', split, NULL, invalid::BIGINT, NULL, invalid = 0 FROM per_split WHERE n_rows IS NOT NULL
    UNION ALL SELECT dataset_id, 'empty_text', split, NULL, empty::BIGINT, NULL, empty = 0 FROM per_split WHERE n_rows IS NOT NULL
    UNION ALL SELECT dataset_id, 'unique_pairs', split, NULL, uniq::BIGINT, NULL, NULL FROM per_split WHERE n_rows IS NOT NULL
    UNION ALL SELECT dataset_id, 'script', split, NULL, script, 9000, script >= 9000 FROM script
    UNION ALL SELECT dataset_id, 'overlap', split_a, split_b, overlap::BIGINT, NULL, NOT (split_a = 'train' AND overlap > 0) FROM pair_overlaps
)
SELECT * FROM checks
UNION ALL
SELECT dataset_id, 'verdict', NULL, NULL, NULL, NULL, NOT coalesce(bool_or(passed = false), false)
FROM checks GROUP BY dataset_id
