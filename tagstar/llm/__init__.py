"""Operators that turn a corpus of documents into training data for language models.

Each module holds one operator over DataFrames; ``jobs`` applies them to a
folder of tables. Nothing else in the library imports this subpackage.
"""
