"""Operators that prepare text and embeddings for training language models.

Every operator takes DataFrames and returns a DataFrame; ``queries`` applies
each one to a folder of tables.  Documents need the columns ``doc_id`` and
``text``; what else they hold is left alone.
"""
