"""Detect toxic passages as maximal-scoring segments of word log-odds, and use them to score documents."""
