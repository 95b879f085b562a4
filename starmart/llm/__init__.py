"""Operators for preparing text corpora for language-model training.

Each operator takes and returns DataFrames and reads only the columns it
names, so further columns never clash with its own.  Unless an operator
says otherwise, NULL text counts as empty text, an empty table gives an
empty result, and rows that share an id are judged each on its own text.
"""
