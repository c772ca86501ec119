"""Operators that prepare web text and embeddings as language-model training data."""
