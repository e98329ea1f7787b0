"""Tillbook: curate retail transactions on Spark, publish daily totals and analyse them."""

__version__ = "0.1.0"
