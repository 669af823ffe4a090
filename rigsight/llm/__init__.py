"""Preparing text corpora for language-model training: dedup, filters, scans, tokens, web pages."""
