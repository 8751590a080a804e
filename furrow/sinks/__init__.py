"""Sinks: text exports in furrow's line formats."""
