"""Operators that prepare a text corpus for training language models.

Each operator reads only its required columns (`doc_id` and `text` for documents), so extra columns
never collide with its output. Operators that filter documents return every input column unchanged.
`queries` binds each operator to its input table.
"""
