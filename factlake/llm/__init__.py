"""Text corpus preprocessing for language model training.

Operators take a DataFrame with a ``text`` column. Those that match rows to each other or to labels
also require an integer ``doc_id``. Annotation operators preserve all input rows and columns: an
output column overwrites an input column of the same name, and no other names can collide.
"""
