"""Operators that prepare a text corpus for language-model training.

Nothing else in the library imports this package.  Every operator takes and
returns DataFrames; ``jobs`` holds one function per operator that applies it to
a stored table.
"""
