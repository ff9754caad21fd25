"""Corpus preparation for language model training: filtering, deduplication and mixing.

Every operator processes text without truncation and returns an empty result for empty input. Extra
columns may have any name: they are passed through, or overwritten by an output column of the same
name. Each operator documents how it handles nulls, ties and duplicate rows.
"""
