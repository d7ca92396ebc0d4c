"""Skew-safe plan building blocks shared by the operators."""

from recspark.plans.ordering import dense_index, global_index, positions_within
from recspark.plans.skew import hot_keys, salted_join

__all__ = ["dense_index", "global_index", "hot_keys", "positions_within", "salted_join"]
