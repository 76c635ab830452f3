"""Preparation of text corpora for language-model training: cleaning, deduplication, token counts and packing.

Every operator takes and returns DataFrames and works on whole texts; nothing
else in the library depends on this package.
"""
