"""A PySpark warehouse that benchmarks video channels against their market."""

from nichescope.config import Bounds, KeywordRules

__all__ = ["Bounds", "KeywordRules"]
