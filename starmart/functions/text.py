"""Column expressions for cleaning names, descriptions and other free text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    lit,
    lower,
    regexp_replace,
    substr,
    substring,
    translate,
    upper,
)

# The code points with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
    "\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Placeholder stored in dimension tables when the source text is null.
MISSING_TEXT = "None"

# Lowercase accented Portuguese letters and their unaccented equivalents.
_ACCENTED = "áàâãçéêíóôõúü"
_UNACCENTED = "aaaaceeiooouu"


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace; Spark's `trim` only removes ASCII spaces."""
    return btrim(text, lit(WHITE_SPACE))


def clean_text(text: Column | str) -> Column:
    """Trim whitespace and replace null with `MISSING_TEXT`, as stored in dimension tables."""
    return coalesce(strip(text), lit(MISSING_TEXT))


def capitalize(text: Column | str) -> Column:
    """Uppercase the first letter and lowercase the rest, unlike `initcap`, which works per word."""
    return concat(upper(substring(text, 1, 1)), lower(substr(text, lit(2))))


def normalize_text(text: Column | str, separator: str = " ") -> Column:
    """Normalize text for comparison: lowercase it and replace whitespace runs with `separator`."""
    return regexp_replace(lower(text), f"[{WHITE_SPACE}]+", separator)


def strip_accents(text: Column | str) -> Column:
    """Remove accents from lowercase Portuguese text in composed or decomposed Unicode form."""
    return regexp_replace(translate(text, _ACCENTED, _UNACCENTED), r"\p{M}", "")
