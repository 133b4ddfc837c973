"""Preparing text for language-model training: scoring, filtering,
deduplication, redaction, token encoding and packing of document tables."""
