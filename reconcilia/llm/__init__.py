"""Operators for preparing training text for language models.

Each module holds one operator on DataFrames and, where it has one, the query
that applies it to a folder of tables.
"""
