"""Label vocabulary and the column expressions that map raw labels to class ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paireval.functions.text import strip

# Class names in id order: 0 entailment, 1 neutral, 2 contradiction.
LABEL_NAMES = ["entailment", "neutral", "contradiction"]

# Accepted spellings of each class, compared after trimming and lower-casing.
LABEL_ALIASES = {
    "entailment": 0,
    "entail": 0,
    "entailed": 0,
    "e": 0,
    "0": 0,
    "neutral": 1,
    "neither": 1,
    "n": 1,
    "1": 1,
    "contradiction": 2,
    "contradict": 2,
    "contradictory": 2,
    "c": 2,
    "2": 2,
}

# Exact, case-sensitive dictionary applied by apply_label_map by default.
DEFAULT_LABEL_MAP = {"entailment": 0, "neutral": 1, "contradiction": 2}

# A plain decimal number, optionally signed, with an optional exponent.
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def literal_map(mapping: dict) -> Column:
    """A MapType literal built from a small Python dict."""
    items = []
    for key, value in mapping.items():
        items += [F.lit(key), F.lit(value)]
    return F.create_map(*items)


def is_valid_label(label: Column, n_classes: int = len(LABEL_NAMES)) -> Column:
    """True when a numeric label is a class id 0..n_classes-1 (false for null)."""
    return F.coalesce(label.between(0, n_classes - 1), F.lit(False))


def canonical_label(raw: Column, aliases: dict = LABEL_ALIASES, n_classes: int = len(LABEL_NAMES)) -> Column:
    """Class id of a raw label given as text, or null when it cannot be mapped.

    A trimmed value that is a number equal to a whole class id ('2', '2.0') gives
    that id; otherwise the trimmed, lower-cased value is looked up in the aliases.
    Fractions, out-of-range numbers, empty text and unknown words give null.
    """
    trimmed = strip(raw)
    number = F.when(trimmed.rlike(_NUMBER), trimmed.try_cast("double"))
    whole = F.when(
        (number == F.floor(number)) & number.between(0, n_classes - 1),
        number.cast("int"),
    )
    looked_up = F.try_element_at(literal_map(aliases), F.lower(trimmed)).cast("int")
    return F.when(number.isNotNull(), whole).otherwise(looked_up)


def mapped_label(raw: Column, mapping: dict = DEFAULT_LABEL_MAP) -> Column:
    """Class id through an exact, case-sensitive dictionary; null when unmapped."""
    return F.try_element_at(literal_map(mapping), raw).cast("int")


def label_name(label_id: Column, names: list = LABEL_NAMES) -> Column:
    """Name of a class id (null outside the vocabulary)."""
    inside = label_id.between(0, len(names) - 1)
    return F.when(inside, F.element_at(F.array(*[F.lit(n) for n in names]), (label_id + 1).cast("int")))
