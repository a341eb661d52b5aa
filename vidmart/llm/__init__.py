"""Operators for preparing large text collections for language-model training.

Each module holds one operator that takes and returns DataFrames; ``jobs``
applies them to the landed ``documents``, ``pages`` and ``embeddings`` tables.
"""
