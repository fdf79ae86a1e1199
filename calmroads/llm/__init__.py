"""Operators that prepare a text corpus for training language models. Nothing else in the library depends on them.

Each takes a DataFrame with ``doc_id`` and ``text``. Unless documented otherwise, other columns are ignored, so they
cannot cause name collisions. Null text is treated as empty, text is never truncated, and an empty input gives an
empty result. ``calmroads.llm.queries`` applies each operator to a data directory.
"""
