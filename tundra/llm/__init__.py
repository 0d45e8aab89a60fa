"""Operators that prepare text for language-model training: scoring, deduplication, mixing and tokenizing."""
