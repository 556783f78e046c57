"""Operators that turn a text corpus into training data for language models.

Each operator reads only the specified input columns, so other columns never collide with its own.
Ids are integers. The rest of the library does not depend on this package.
"""
