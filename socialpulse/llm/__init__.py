"""Operators that prepare text corpora for training: find, score, deduplicate, mix, encode."""
