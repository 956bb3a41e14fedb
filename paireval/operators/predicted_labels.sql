-- Predicted class (first largest logit) and softmax probabilities of every distinct prediction.
WITH distinct_predictions AS (
    SELECT DISTINCT run_id, step, split, example_id, logits FROM predictions
),
with_max AS (SELECT *, list_max(logits) AS top FROM distinct_predictions)
SELECT run_id, step, split, example_id,
       (list_position(logits, top) - 1)::INTEGER AS pred_label_id,
       list_transform(logits, lambda x: exp(x - top) / list_sum(list_transform(logits, lambda y: exp(y - top)))) AS probs
FROM with_max
