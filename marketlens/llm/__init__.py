"""Preparing text corpora for training language models.

Each module is one operator over DataFrames: toxicity scoring, fingerprints,
several kinds of de-duplication, decontamination against benchmarks, token
counts, packing, chat formatting and HTML rendering. ``queries`` runs each over
the stored tables of a folder.
"""
