"""Operators for preparing text corpora for language-model training.

Each module holds one operator with its own general interface; ``jobs`` binds
them to the tables of a data folder. Nothing outside this package needs it.
"""
