"""Column expressions over a fixed-length array of class logits.

The number of classes is known when the plan is built, so every expression is
spelt out element by element. That keeps it inside whole-stage code generation,
where higher-order lambdas would be interpreted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _elements(logits: Column, k: int):
    return [F.element_at(logits, i + 1) for i in range(k)]


def argmax(logits: Column) -> Column:
    """0-based index of the largest logit; the first wins a tie ([1, 3, 3] gives 1)."""
    return (F.array_position(logits, F.array_max(logits)) - 1).cast("int")


def softmax(logits: Column, k: int) -> Column:
    """Class probabilities, computed after subtracting the row maximum."""
    top = F.array_max(logits)
    exps = [F.exp(x - top) for x in _elements(logits, k)]
    total = exps[0]
    for e in exps[1:]:
        total = total + e
    return F.array(*[e / total for e in exps])


def logsumexp(logits: Column, k: int) -> Column:
    """log(sum(exp(logits))), computed stably around the row maximum."""
    top = F.array_max(logits)
    total = None
    for x in _elements(logits, k):
        term = F.exp(x - top)
        total = term if total is None else total + term
    return top + F.log(total)


def gold_loss(logits: Column, gold: Column, k: int) -> Column:
    """Cross-entropy of the gold class: logsumexp(logits) - logits[gold]."""
    return logsumexp(logits, k) - F.element_at(logits, gold + 1)
