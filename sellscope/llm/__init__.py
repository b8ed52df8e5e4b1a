"""Operators that prepare text corpora for training language models.

Each module holds one operator with its general interface, and a ``*_job(spark,
base_dir)`` function that applies it to the corpus tables under ``base_dir``.
"""
