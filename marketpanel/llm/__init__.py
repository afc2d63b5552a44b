"""Preparation of language-model training text at cluster scale.

Archiving, filtering, deduplication, decontamination, redaction and mixing of
document tables. Nothing else in the library imports this package.
"""
