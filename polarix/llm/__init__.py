"""Operators that prepare text for training language models.

Each module holds one operator with a general interface and a thin query over
the landed tables.  Shared helpers: ``textblocks`` (vectorised word and window
hashes over Arrow batches), ``tables`` (reading and settling tables) and
``components`` (connected components of a link table).
"""
