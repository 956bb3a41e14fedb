-- Canonical pairs occurring in two or more rows of a dataset split.
WITH canonical AS (
    SELECT pair_id, dataset_id, split, label, trim(regexp_replace(nfc_normalize(premise), '[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS p, trim(regexp_replace(nfc_normalize(hypothesis), '[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS h FROM pairs
)
SELECT dataset_id, split, p AS premise, h AS hypothesis, count(*)::BIGINT AS n_rows,
       list_sort(list(pair_id)) AS pair_ids, list_sort(list_distinct(list(label))) AS labels
FROM canonical
WHERE p IS NOT NULL AND h IS NOT NULL
GROUP BY dataset_id, split, p, h
HAVING count(*) >= 2
