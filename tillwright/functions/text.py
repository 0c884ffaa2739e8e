"""Text normalisation expressions, all built from JVM-side Spark functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwright.functions.rules import DEFAULT_RULES, Rules

# A word is a maximal run of letters (any script) and digits; every other
# character separates words.
_SEPARATOR = r"([^\p{L}\p{N}])"
# Marks a word start for initcap: a private-use character (never in real
# text) followed by a space, removed again afterwards.
_MARK = "\ue000 "
# A character that ends a word without being a space.
_OTHER_SEPARATOR = r"[^\p{L}\p{N} ]"


def word_case(col: Column | str) -> Column:
    """Upper-case the first character of every word and lower-case the rest.

    Unlike plain ``initcap``, which only starts a word after a space, a word
    here starts after any character that is not a letter or digit, so
    ``in-store`` becomes ``In-Store``; ``B2B`` is a single word and becomes
    ``B2b``.  NULL stays NULL and the empty string stays empty.

    Built from code-generated string functions: after every separator a
    marker and a space are inserted so that ``initcap`` starts a word there,
    and the markers are removed afterwards.  Most labels have no separators but
    spaces and need no markers.
    """
    c = F.lower(F.col(col) if isinstance(col, str) else col)
    marked = F.regexp_replace(c, F.lit(_SEPARATOR), F.lit("$1" + _MARK))
    marked = F.replace(F.initcap(marked), F.lit(_MARK), F.lit(""))
    return F.when(c.rlike(_OTHER_SEPARATOR), marked).otherwise(F.initcap(c))


def clean_label(col: Column | str) -> Column:
    """Trim outer spaces and word-case a free-text label."""
    c = F.col(col) if isinstance(col, str) else col
    return word_case(F.trim(c))


def normalize_payment(col: Column | str, rules: Rules = DEFAULT_RULES) -> Column:
    """Map a raw payment spelling onto the known methods.

    The trimmed, upper-cased value is matched against the rule table; the
    space-insensitive entries (debit card) are matched with every space
    removed.  NULL becomes ``Unknown``; any other value is kept readable as
    its trimmed, word-cased form.
    """
    c = F.col(col) if isinstance(col, str) else col
    key = F.upper(F.trim(c))
    spaceless = F.replace(key, F.lit(" "), F.lit(""))
    expr = F.when(c.isNull(), F.lit(rules.unknown_payment))
    for spelling, method in rules.payment_map:
        expr = expr.when(key == spelling, F.lit(method))
    for spelling, method in rules.payment_spaceless_map:
        expr = expr.when(spaceless == spelling, F.lit(method))
    return expr.otherwise(clean_label(c))


def map_gender(col: Column | str, rules: Rules = DEFAULT_RULES) -> Column:
    """Map one raw gender value to its label, or NULL when it is not recognised."""
    c = F.col(col) if isinstance(col, str) else col
    key = F.upper(F.trim(c))
    expr = None
    for spelling, label in rules.gender_map:
        expr = (F.when if expr is None else expr.when)(key == spelling, F.lit(label))
    return expr.otherwise(F.lit(None).cast("string"))
