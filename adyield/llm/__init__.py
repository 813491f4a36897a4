"""Preparing text corpora for language-model training: filters, deduplication, search and encoding."""
