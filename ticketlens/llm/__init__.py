"""Preparation of text corpora for language models: de-duplication, filters, tokens, search and packing."""
