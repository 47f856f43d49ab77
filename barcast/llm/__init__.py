"""Operators for preparing text corpora that language models are trained on.

Each module holds one operator with its general interface, and a thin
query of (spark, data_dir) over the corpus tables beside it.
"""
