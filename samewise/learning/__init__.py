"""Matchers and thresholds that are learned from the data instead of set by hand."""
