-- Validation and test rows whose canonical pair also occurs in the dataset's train split.
WITH canonical AS (
    SELECT pair_id, dataset_id, split, trim(regexp_replace(nfc_normalize(premise), '[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS p, trim(regexp_replace(nfc_normalize(hypothesis), '[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS h FROM pairs
),
train AS (
    SELECT dataset_id, p, h, count(*) AS train_rows
    FROM canonical WHERE split = 'train' AND p IS NOT NULL AND h IS NOT NULL
    GROUP BY ALL
)
SELECT c.pair_id, c.dataset_id, c.split, t.train_rows::BIGINT AS train_rows
FROM canonical c JOIN train t ON c.dataset_id = t.dataset_id AND c.p = t.p AND c.h = t.h
WHERE c.split IN ('validation', 'test')
