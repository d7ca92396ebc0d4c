"""Column names used throughout the library."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Columns:
    """Names of the user, item, rating and prediction columns of an interaction table."""

    user: str = "user_id"
    item: str = "book_id"
    rating: str = "rating"
    prediction: str = "prediction"


DEFAULT = Columns()

# The five interaction columns in their stored order.
INTERACTION_COLUMNS = ["user_id", "book_id", "is_read", "rating", "is_reviewed"]
