"""Preparation of text corpora for language models: de-duplication, decontamination,
extraction, language identification and mixing.

Nothing else in the library imports this subpackage.
"""
