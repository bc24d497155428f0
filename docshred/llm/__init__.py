"""Operators for preparing text corpora for language-model training: extraction, filtering,
near-duplicate detection, mixing, token counting and packing."""
