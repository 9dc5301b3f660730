"""Operators that turn raw documents into training data for language models.

They take a DataFrame with a ``text`` column and, where documents are compared or stored, an integer
``doc_id``. Other columns pass through, except that a result column replaces one of the same name.
"""
