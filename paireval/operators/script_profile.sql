-- Script gate over the seeded sample of up to 3000 rows per dataset and split.
WITH ranked AS (
    SELECT pair_id, dataset_id, split, premise, hypothesis,
           row_number() OVER (PARTITION BY dataset_id, split ORDER BY md5('42:' || pair_id::VARCHAR), pair_id) AS rank
    FROM pairs
),
sample AS (
    SELECT pair_id, dataset_id, split, trim(regexp_replace(nfc_normalize(premise), '[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS p, trim(regexp_replace(nfc_normalize(hypothesis), '[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS h FROM ranked WHERE rank <= 3000
),
ratios AS (
    SELECT s.dataset_id, s.split, coalesce(CASE WHEN s.p IS NULL THEN NULL WHEN length(regexp_replace(s.p, '[^\p{L}]', '', 'g')) = 0 THEN 0.0 ELSE len(list_filter(string_split(regexp_replace(s.p, '[^\p{L}]', '', 'g'), ''), lambda ch: unicode(ch) BETWEEN d.script_lo AND d.script_hi)) / length(regexp_replace(s.p, '[^\p{L}]', '', 'g')) END, 0.0) AS premise_ratio, coalesce(CASE WHEN s.h IS NULL THEN NULL WHEN length(regexp_replace(s.h, '[^\p{L}]', '', 'g')) = 0 THEN 0.0 ELSE len(list_filter(string_split(regexp_replace(s.h, '[^\p{L}]', '', 'g'), ''), lambda ch: unicode(ch) BETWEEN d.script_lo AND d.script_hi)) / length(regexp_replace(s.h, '[^\p{L}]', '', 'g')) END, 0.0) AS hypothesis_ratio
    FROM sample s JOIN datasets d ON d.dataset_id = s.dataset_id
),
pooled AS (
    SELECT dataset_id, split, premise_ratio AS ratio FROM ratios
    UNION ALL
    SELECT dataset_id, split, hypothesis_ratio AS ratio FROM ratios
)
SELECT dataset_id, split, (count(*) / 2)::BIGINT AS sampled_rows,
       round(avg(ratio), 4) AS mean_ratio, round(median(ratio), 4) AS median_ratio,
       round(100.0 * count(*) FILTER (WHERE ratio > 0.9) / count(*), 2) AS pct_texts_above,
       round(min(ratio), 4) AS min_ratio, round(avg(ratio), 4) >= 0.90 AS passed
FROM pooled GROUP BY ALL
