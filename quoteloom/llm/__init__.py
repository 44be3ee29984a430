"""Operators that prepare a text corpus for training language models.

They take a DataFrame of documents with a bigint ``doc_id`` and a ``text`` column. Unless documented otherwise:

* null text is treated as empty, and text is never truncated;
* rows are identified by id and text together, so rows with null or duplicate ids remain distinguishable;
* duplicate rows produce identical results;
* other columns are ignored regardless of their names, and filters pass them through unchanged;
* an empty DataFrame produces an empty result.
"""
