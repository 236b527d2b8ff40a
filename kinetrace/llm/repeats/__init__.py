"""Exact substring deduplication: use suffix sorting to remove every long byte string that repeats in a corpus.

``fragments`` partitions the text so that equal substrings share a key, ``bwt`` sorts the suffixes of one collection
column by column, ``index`` does so for all collections via intermediate files, and ``removal`` removes the repeats.
"""
