"""Column expressions over text: canonical form, script share and pair identity.

Canonical text is Unicode NFC, then every run of white space (Unicode White_Space
plus the separators U+001C..U+001F, which Python counts as space) becomes one
space, then both ends are trimmed. Case is kept and null stays null.

Spark SQL has no normalisation function, but Spark 4 ships ICU4J (for string
collations), so NFC runs inside the JVM through the built-in `java_method`
calling ICU's public `Normalizer.compose`. No text crosses into Python. For a
Spark build without ICU, `nfc_python` does the same through an Arrow-batched
pandas UDF.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# White space as Python's str.isspace() sees it: Unicode White_Space and the
# information separators U+001C..U+001F.
WHITESPACE_RUN = r"(?U)[\s\x{1C}-\x{1F}]+"


# The UDF runs in Python workers; shipping this module's functions by value
# means executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@pandas_udf(StringType())
def _nfc(texts: pd.Series) -> pd.Series:
    import unicodedata

    return texts.map(lambda t: unicodedata.normalize("NFC", t) if isinstance(t, str) else None)


def nfc(text: Column) -> Column:
    """Unicode NFC of a string column, computed in the JVM; null stays null."""
    compose = F.call_function("java_method", F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), text, F.lit(False))
    return F.when(text.isNotNull(), compose)


def nfc_python(text: Column) -> Column:
    """Unicode NFC through Python's unicodedata, for Spark builds without ICU4J."""
    return _nfc(text)


def strip(text: Column) -> Column:
    """Removes white space (as Python's str.strip sees it) from both ends."""
    return F.regexp_replace(text, r"(?U)^[\s\x{1C}-\x{1F}]+|[\s\x{1C}-\x{1F}]+$", "")


def collapse_whitespace(text: Column) -> Column:
    """Each white-space run becomes one space, then the ends are trimmed."""
    return F.trim(F.regexp_replace(text, WHITESPACE_RUN, " "))


def normalise_text(text: Column, nfc_form=None) -> Column:
    """Canonical form of a text: NFC, white space collapsed, trimmed, case kept."""
    return collapse_whitespace((nfc_form or nfc)(text))


def is_empty_text(text: Column) -> Column:
    """True for a null or empty canonical text."""
    return text.isNull() | (F.length(text) == 0)


def script_ratio(text: Column, lo: Column, hi: Column) -> Column:
    """Share of letters (general category L*) whose code point lies in [lo, hi].

    0.0 for a text without letters, null for a null text. Vowel signs, digits,
    spaces and punctuation are not letters. The range may differ per row, so the
    pattern is built per row; Spark keeps the last compiled pattern, which makes
    this cheap when rows of one dataset arrive together.
    """
    outside = F.format_string("[^\\x{%X}-\\x{%X}]+", lo, hi)
    only_letters = F.regexp_replace(text, F.lit("\\P{L}+"), F.lit(""))
    letters = F.length(only_letters)
    inside = F.length(F.regexp_replace(only_letters, outside, F.lit("")))
    ratio = F.when(letters > 0, inside.cast("double") / letters.cast("double")).otherwise(F.lit(0.0))
    return F.when(text.isNotNull(), ratio)


def pair_key(premise: Column, hypothesis: Column) -> Column:
    """32-byte identity of an ordered text pair, used as a narrow shuffle key.

    SHA-256 of the premise's length, a colon, the premise and the hypothesis:
    the length prefix keeps ('ab', 'c') apart from ('a', 'bc') whatever
    characters the texts hold. Null when either text is null.
    """
    encoded = F.concat(F.length(premise).cast("string"), F.lit(":"), premise, hypothesis)
    return F.unhex(F.sha2(encoded.cast("binary"), 256))
