"""Preparation of text corpora for language-model training.

Each module holds one operator on DataFrames; ``jobs`` applies them to a folder of tables and
``corpus_pipeline`` at the top of the repository chains five of them.
"""
