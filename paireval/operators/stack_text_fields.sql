-- Premise and hypothesis stacked into one text column, two rows per pair.
SELECT pair_id, 'premise' AS field, premise AS text FROM pairs
UNION ALL
SELECT pair_id, 'hypothesis' AS field, hypothesis AS text FROM pairs
