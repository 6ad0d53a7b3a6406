"""Operators that turn a raw text corpus into training data for language models.

The rest of the library does not depend on this package. Unless documented otherwise, each operator
preserves the input rows and columns and adds its output columns, replacing any with the same name.
"""
