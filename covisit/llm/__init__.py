"""Preparing text corpora for language-model training: filters, duplicates, search, tokens.

Nothing outside this package imports it.  ``jobs`` holds the ready-made jobs over a
folder of Parquet tables; the other modules are the operators behind them.
"""
