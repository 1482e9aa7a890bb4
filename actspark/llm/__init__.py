"""Preparation of text and embedding corpora for language-model training.

Each module holds one operator on DataFrames; ``jobs`` applies them to the tables
``documents``, ``labels`` and ``embeddings`` of a data folder.
"""
