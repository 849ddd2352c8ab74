"""Lazy compositions of the operators: extracts, feature tables and estimates. This package performs no writes."""
