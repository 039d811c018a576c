"""Preparation of text corpora for language-model training.

Each module holds one operator over DataFrames of documents: personal data,
quality rules, four kinds of duplicate removal, benchmark decontamination,
language identification, token files and sequence packing.  ``jobs`` applies
them to a folder of tables.  Nothing outside this package imports it.
"""
