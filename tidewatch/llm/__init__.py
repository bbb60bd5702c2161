"""Preparing text corpora for language-model training: filters, duplicates,
secrets, mixing, language-model scores, chat formatting, token files and packing.

Every operator takes DataFrames and picks the columns it needs by name, so
further columns, whatever they are called, never reach it.
"""
