"""Operators that prepare text corpora for language-model training.

Nothing else in the library imports this subpackage. Each module holds one operator with
a general interface over DataFrames; :mod:`coopaudit.llm.jobs` runs them over stored
tables with production parameters.
"""
