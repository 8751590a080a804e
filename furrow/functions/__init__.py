"""Column-level helpers: text parsing and formatting, vectors, letter counts."""
