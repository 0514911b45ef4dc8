"""Operators that turn a raw document table into training data.

Each module holds one operator with a general interface and a thin job that
applies it to the ``documents`` (or ``pages``) table of a data folder.
"""
