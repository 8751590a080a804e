"""Letter-count features of free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The letters counted as document features, in feature order.
LETTERS = "aeiouhnrstz"


def letter_counts(text: Column, letters: str = LETTERS) -> Column:
    """array<double>: occurrences of each letter in ``text`` (case-sensitive; null text counts 0)."""
    t = F.coalesce(text, F.lit(""))
    return F.array(*[(F.length(t) - F.length(F.replace(t, F.lit(ch), F.lit("")))).cast("double")
                     for ch in letters])
