"""Operators that prepare text corpora for training language models.

Every operator takes a DataFrame and the names of its id and text columns, reads
only those, and returns its own columns beside the id.  Other columns, whatever
their names, are ignored.
"""
