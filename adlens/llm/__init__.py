"""Operators that prepare text corpora for training language models.

Every operator takes DataFrames and returns DataFrames.  Nothing else in the
library imports this subpackage.
"""
