"""Column expressions shared by the operators."""

from recspark.functions.hashing import seeded_uniform

__all__ = ["seeded_uniform"]
