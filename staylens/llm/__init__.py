"""Operators that prepare text, pages, conversations and vectors for training language models.

Each module holds one operator with a general interface, and a ``run_<name>(spark, root)`` job that applies it
to the stored tables under ``root``.  Nothing else in the library imports this package.
"""
