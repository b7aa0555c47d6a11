"""Operators that prepare text, pages and vectors for training language models.

Functions passed to Spark tasks are pickled by reference, so executors need this package on
their Python path (`--py-files`, or an installed package).
"""
