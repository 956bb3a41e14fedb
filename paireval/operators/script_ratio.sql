-- Share of letters inside the dataset's code-point range, for each canonical text.
WITH canonical AS (
    SELECT pair_id, dataset_id, trim(regexp_replace(nfc_normalize(premise), '[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS p, trim(regexp_replace(nfc_normalize(hypothesis), '[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS h FROM pairs
)
SELECT c.pair_id, c.dataset_id, CASE WHEN c.p IS NULL THEN NULL WHEN length(regexp_replace(c.p, '[^\p{L}]', '', 'g')) = 0 THEN 0.0 ELSE len(list_filter(string_split(regexp_replace(c.p, '[^\p{L}]', '', 'g'), ''), lambda ch: unicode(ch) BETWEEN d.script_lo AND d.script_hi)) / length(regexp_replace(c.p, '[^\p{L}]', '', 'g')) END AS premise_ratio, CASE WHEN c.h IS NULL THEN NULL WHEN length(regexp_replace(c.h, '[^\p{L}]', '', 'g')) = 0 THEN 0.0 ELSE len(list_filter(string_split(regexp_replace(c.h, '[^\p{L}]', '', 'g'), ''), lambda ch: unicode(ch) BETWEEN d.script_lo AND d.script_hi)) / length(regexp_replace(c.h, '[^\p{L}]', '', 'g')) END AS hypothesis_ratio
FROM canonical c JOIN datasets d ON d.dataset_id = c.dataset_id
