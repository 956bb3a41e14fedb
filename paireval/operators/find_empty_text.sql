-- Pairs whose canonical premise or hypothesis is null or empty.
WITH canonical AS (
    SELECT pair_id, dataset_id, split, trim(regexp_replace(nfc_normalize(premise), '[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS p, trim(regexp_replace(nfc_normalize(hypothesis), '[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS h FROM pairs
)
SELECT pair_id, dataset_id, split, (p IS NULL OR p = '') AS premise_empty, (h IS NULL OR h = '') AS hypothesis_empty
FROM canonical
WHERE p IS NULL OR p = '' OR h IS NULL OR h = ''
