"""Preparation of text corpora for language-model training, as Spark jobs.

Documents arrive as a table with ``doc_id``, ``text``, ``lang``, ``source`` and
``n_chars``. Every job reads whole texts and treats a null text as an empty one.
"""
