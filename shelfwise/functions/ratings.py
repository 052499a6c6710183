"""Rating rules shared by cleaning, relevance and signal building.

A rating is valid when it is not null, not NaN and between 1 and 5 inclusive;
fractional stars such as 3.5 pass, and 0 means "unrated".  When a reader rated a
book several times, the highest valid rating wins, and the pair counts as read
when any row carrying that highest rating is read.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bounds of the star scale, inclusive.
RATING_MIN = 1.0
RATING_MAX = 5.0
# A held-out pair is relevant when read and rated at least this much.
RELEVANT_MIN_RATING = 4.0


def is_valid_rating(rating: Column) -> Column:
    """True for a non-null, non-NaN rating within the star scale."""
    return rating.isNotNull() & ~F.isnan(rating) & rating.between(RATING_MIN, RATING_MAX)


def best_rating(rating: Column, is_read: Column) -> Column:
    """Aggregate: the highest (rating, is_read) struct of a group.

    Struct ordering compares the rating first; among rows with the top rating a
    null ``is_read`` sorts below 0 and 1, so the result's ``is_read`` is 1 if any
    such row is read, else 0 if any is 0, else null.  Only valid ratings may be
    fed in (NaN sorts above every number).
    """
    return F.max(F.struct(rating.alias("rating"), is_read.alias("is_read")))
