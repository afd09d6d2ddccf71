"""Preparing a text corpus for language-model training, as Spark jobs.

Each module holds one operator over a table of documents: secret scanning,
token counting, near-duplicate and exact duplicate detection, repeated-line
removal, language identification, sketches, sharding, mixing and packing.
``jobs`` applies them to the ``documents`` table of a folder.
"""
