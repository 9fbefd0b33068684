"""Operators for preparing language-model training data from a table of documents.

Each module holds one operator with a general interface (DataFrames in, DataFrames
out); :mod:`eventfold.llm.queries` applies them to a folder of tables.
"""
