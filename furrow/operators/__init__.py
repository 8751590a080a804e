"""Operators: preparation, models, metrics, clustering, itemsets, recommendations."""
