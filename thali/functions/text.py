"""Label normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of a label: space and tab.
PAD_CHARACTERS = " \t"


def trim_pad(c: Column | str) -> Column:
    """Remove leading and trailing spaces and tabs."""
    col = F.col(c) if isinstance(c, str) else c
    return F.trim(col, F.lit(PAD_CHARACTERS))


def clean_label(c: Column | str) -> Column:
    """Trimmed label, with an empty result treated as missing."""
    return F.nullif(trim_pad(c), F.lit(""))


def canonical_label(c: Column | str) -> Column:
    """Trimmed and lower-cased label, used to spot spelling variants."""
    return F.lower(clean_label(c))
