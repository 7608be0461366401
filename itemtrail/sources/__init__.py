"""Readers and writers for the text and columnar formats of the recommender.

Readers of text formats return ``(rows, quarantine)``: malformed input is kept
with its raw text and a reason instead of failing the job or vanishing.
"""
