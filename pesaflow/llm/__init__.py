"""Preparation of text corpora for language-model training: scoring, mixing, packing,
chat formatting, licence scans, deduplication, personal data and quality rules.

Nothing else in the library imports this subpackage.
"""
