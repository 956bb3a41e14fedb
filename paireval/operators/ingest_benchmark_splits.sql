-- Canonical pairs that pass the strict load: label 0..2 and both texts non-empty.
WITH canonical AS (
    SELECT pair_id, dataset_id, split, label, trim(regexp_replace(nfc_normalize(premise), '[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS p, trim(regexp_replace(nfc_normalize(hypothesis), '[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS h FROM pairs
)
SELECT pair_id, dataset_id, split, p AS premise, h AS hypothesis, label::INTEGER AS label
FROM canonical
WHERE label IN (0, 1, 2) AND p IS NOT NULL AND p <> '' AND h IS NOT NULL AND h <> ''
