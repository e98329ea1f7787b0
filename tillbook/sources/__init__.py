"""Readers for the raw feed, the category dimension and stored datasets."""
