"""Preparation of text corpora for language-model training: filters, near-duplicates, packing and token files.

Nothing else in the library imports this subpackage.
"""
