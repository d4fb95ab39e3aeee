"""Preparing text for language-model training: sharding, deduplication, decontamination,
web archives, source mixing, vector search and document classifiers.

Each module holds one operation as functions over DataFrames, and a ``run_*``
function that applies it to the stored tables. Nothing outside this package
imports it.
"""
