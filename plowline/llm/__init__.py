"""Preparation of text corpora for language-model training.

Every operator takes DataFrames and returns a DataFrame; ``queries`` applies
each to the corpus tables (``documents``, ``pages``, ``benchmark``, ``labels``)
of a folder.
"""
