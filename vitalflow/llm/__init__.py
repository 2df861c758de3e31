"""Preparation of text corpora for language-model training.

One module per operator. Each operator takes DataFrames and column names, reads only the
columns it is told about and returns its own, so further input columns, whatever their
names, never clash. ``jobs`` applies the operators to a folder of Parquet tables.
"""
