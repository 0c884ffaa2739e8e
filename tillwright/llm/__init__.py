"""Preparing text corpora for training language models.

Each module holds one operator on DataFrames and, at its end, the report that
applies it to the tables of a folder.  Nothing else in the library imports
this package.
"""
