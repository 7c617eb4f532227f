"""Readers and writers for record files, gold files, N-Triples and stored tables."""
