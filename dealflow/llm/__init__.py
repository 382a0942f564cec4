"""Prepare text corpora for language model training: filtering, deduplication, mixing, scoring and encoding.

Nothing else in the library depends on this package.
"""
