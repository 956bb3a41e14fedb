-- Canonical texts of every pair and whether either changed.
WITH canonical AS (
    SELECT pair_id, premise, hypothesis, trim(regexp_replace(nfc_normalize(premise), '[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS p, trim(regexp_replace(nfc_normalize(hypothesis), '[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS h FROM pairs
)
SELECT pair_id, p AS premise, h AS hypothesis, (p IS DISTINCT FROM premise OR h IS DISTINCT FROM hypothesis) AS changed
FROM canonical
