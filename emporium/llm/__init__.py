"""Operators that prepare text and vectors for training language models.

Each module holds one operator over DataFrames; ``queries`` applies them to
the ``documents`` and ``embeddings`` tables of a folder. Nothing else in the
library imports this package.
"""
