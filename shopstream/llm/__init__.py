"""Preparation of language-model training data: one module per operation over a corpus table."""
