"""Prepare a text corpus for training language models: filter, deduplicate, score, pack and store.

Nothing else in the library imports this package. Unless documented otherwise, operators treat null
text as empty, return a result for every input row (including duplicates), and overwrite any input
column that has the same name as an output column.
"""
