"""Prepare a text corpus for training language models: filter, deduplicate, decontaminate, tokenize and archive it.

Operators take a DataFrame of documents with at least the columns ``doc_id`` and ``text``. Most return the same rows
with annotation columns added. Other columns pass through unchanged, unless an output column of the same name
overwrites them. Nothing else in the library depends on this package.
"""
