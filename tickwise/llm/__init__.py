"""Operators that prepare text corpora for language-model training.

Every operator takes and returns DataFrames (or Columns) over a table of
documents with an integer id and a text. Each module's docstring says what the
operator does with nulls, empty texts and repeated rows.
"""
