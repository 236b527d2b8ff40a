"""Readers and writers for tables, delivered CSV files and scratch data."""
