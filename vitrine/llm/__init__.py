"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator on a DataFrame and the job that applies it to the tables
of a corpus folder: ``documents``, ``labels``, ``pages`` and ``embeddings``.
"""
