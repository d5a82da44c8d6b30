"""Operators that prepare text and vector collections for model training."""
