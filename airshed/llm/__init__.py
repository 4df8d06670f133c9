"""Preparation of text corpora for training language models, as Spark jobs.

Documents are identified by a key column. Null keys are allowed; integer keys
beyond 2^53 are exact only in a table without null keys.
"""
