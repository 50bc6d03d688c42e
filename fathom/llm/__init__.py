"""Preparation of training text: quality rules, duplicate removal, language labels, packing, token files.

Every operator takes a DataFrame of documents (an id column and a text column, whose names are
parameters) and returns a DataFrame with columns of its own, so further columns of the input never
clash.  Unless an operator says otherwise, a NULL text is an empty text, rows without an id are left
out where results are matched by id, and rows that share an id count once, with the smallest text.

``jobs`` holds the named jobs over the corpus tables.
"""
