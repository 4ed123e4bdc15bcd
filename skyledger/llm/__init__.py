"""Operators that prepare a text corpus for language-model training.

Each module holds one operator on DataFrames; ``queries`` applies them to stored
tables. Texts are always processed whole. Operators read the columns they are
told to and nothing else, so a table may carry any other columns.
"""
