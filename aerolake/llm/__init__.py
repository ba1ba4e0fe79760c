"""Operators for preparing language-model training data.

Each module holds one operator on plain DataFrames; ``queries`` applies them to
the standard tables (``documents``, ``labels``, ``embeddings``, ``conversations``).
"""
