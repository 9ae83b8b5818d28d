"""Operators that prepare web and document corpora as training data."""
