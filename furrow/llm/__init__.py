"""Operators for preparing text and embedding corpora as training data."""
