"""Spark-native batch machine learning on landing tables of text lines."""
