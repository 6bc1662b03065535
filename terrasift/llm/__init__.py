"""Preparation of text corpora for training language models: quality, duplicates, mixing, packing, formats."""
