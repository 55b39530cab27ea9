"""Text preprocessing for language model training: filtering, deduplication, mixing and encoding.

Document operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column, and
return its rows with their output columns added. An output column replaces any input column of the
same name; all other input columns pass through unchanged, regardless of their names.

Nothing else in the library depends on this subpackage.
"""
