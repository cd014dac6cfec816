"""Operators that prepare web text as training data for language models.

Each module holds one operator with a general interface; ``jobs`` applies them
to the tables of a corpus folder. Nothing outside this package imports it.
"""
