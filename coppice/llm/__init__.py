"""Operators that turn crawled documents into training data for language models.

Nothing else in the library depends on this subpackage.
"""
