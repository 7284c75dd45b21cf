"""Text corpus preparation for language model training.

The operators accept any DataFrame with ``doc_id`` and ``text`` columns and ignore all other columns, regardless
of name. ``jobs`` applies each operator to the tables in a directory. Nothing else in moodmill depends on this
package.
"""
