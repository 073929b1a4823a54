"""Operators for preparing text corpora for language-model training.

Each module holds one operator: a function from DataFrames to a DataFrame
with its own parameters, and a ``run_<name>(spark, root)`` function that
applies it to the stored tables ``documents``, ``labels`` and ``embeddings``.
"""
