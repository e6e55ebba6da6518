"""A property-sales warehouse on PySpark.

The source splits each transfer across several lines and repeats the total price on each. This package loads
those lines, aggregates them to one row per sale, validates the resulting star schema and computes market measures.
"""

from deedmart.models.rules import Rules
from deedmart.models.star import DerivedStar, Star
from deedmart.plans.warehouse import Warehouse

__all__ = ["DerivedStar", "Rules", "Star", "Warehouse"]
