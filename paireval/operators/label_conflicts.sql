-- Canonical pairs with two or more distinct valid labels within a dataset.
WITH canonical AS (
    SELECT dataset_id, split, label, trim(regexp_replace(nfc_normalize(premise), '[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS p, trim(regexp_replace(nfc_normalize(hypothesis), '[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS h FROM pairs WHERE label IN (0, 1, 2)
)
SELECT dataset_id, p AS premise, h AS hypothesis, list_sort(list_distinct(list(label))) AS labels,
       list_sort(list_distinct(list(split))) AS splits, count(*)::BIGINT AS n_rows
FROM canonical
WHERE p IS NOT NULL AND h IS NOT NULL
GROUP BY dataset_id, p, h
HAVING count(DISTINCT label) >= 2
