"""Operators that turn a raw text corpus into training data for language models.

Every operator takes a DataFrame and returns one; ``queries`` applies them to
the tables of a data folder.
"""
