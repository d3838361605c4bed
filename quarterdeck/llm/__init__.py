"""Text corpus preparation for language model training.

Every operator takes documents with an integer ``doc_id`` and a string ``text``, or vectors with an
integer ``vec_id``. Unless documented otherwise, operators read no other columns (so extra columns
cannot collide with internal ones), treat null text as empty, never truncate text, and return an
empty result for empty input. The rest of the library does not depend on this package.
"""
