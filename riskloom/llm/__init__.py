"""Operators that turn raw documents into training data for language models.

Nothing else in riskloom depends on this package. See :mod:`riskloom.llm.corpus` for how all
operators handle nulls, duplicate rows and extra columns.
"""
