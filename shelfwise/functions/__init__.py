"""Column expressions shared by the operators."""

from shelfwise.functions.hashing import hash_bucket, portable_hash
from shelfwise.functions.ratings import best_rating, is_valid_rating

__all__ = ["portable_hash", "hash_bucket", "is_valid_rating", "best_rating"]
