"""Exact Jaccard similarity self-join over word shingles that exploits relationships between sets.

``candidates`` selects the sets that could have a match, ``skipping`` compares two size-bounded blocks of sets,
``components`` computes connected components of the matching pairs, and ``join`` combines these steps.
"""
