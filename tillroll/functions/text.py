"""Text helpers for item descriptions."""

from pyspark.sql import Column
from pyspark.sql.functions import char_length, regexp_replace, trim, upper, when


def normalise_text(text: Column) -> Column:
    """Collapse repeated spaces, trim and convert to upper case. Accents and other whitespace are preserved."""
    return upper(trim(regexp_replace(text, " +", " ")))


def pick_longer_text(old: Column, new: Column) -> Column:
    """Return the text with more characters, preferring ``old`` on ties."""
    return when(char_length(new) > char_length(old), new).otherwise(old)
