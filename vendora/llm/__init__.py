"""Operators that prepare web-scale text and vectors for training language models.

Each module holds one operator over DataFrames; ``queries`` applies them to the
``documents``, ``pages``, ``embeddings`` and ``benchmark`` tables of a folder.
"""
