"""The two factors of a BM25 term score (Robertson and Zaragoza, 2009).

A term's score is ``idf * saturation``. The usual ``k1 + 1`` factor is omitted because it does not
affect ranking.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

K1 = 1.2
B = 0.75


def idf(doc_freq: Column, doc_count: Column) -> Column:
    """Return a term's inverse document frequency, which is always positive."""
    return F.log(1 + (doc_count - doc_freq + 0.5) / (doc_freq + 0.5))


def saturation(
    term_freq: Column,
    relative_length: Column,
    k1: Column | float = K1,
    b: Column | float = B,
) -> Column:
    """Return the term frequency saturation, given the field length relative to the mean."""
    return term_freq / (term_freq + k1 * (1 - b + b * relative_length))
