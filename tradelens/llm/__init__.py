"""Preparing text corpora for training language models, as Spark jobs.

Each module holds one operator that takes and returns DataFrames: removal of repeated passages
and lines, near-duplicate search over texts and embeddings, web archives, token accounting,
benchmark decontamination, toxicity scoring and sequence packing. ``jobs`` applies them to a
folder of tables.
"""
