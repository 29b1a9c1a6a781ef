"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents and return it with additional columns. They read ``text`` and, where documented,
``doc_id``, ``lang`` or ``source``. Other columns pass through unchanged, unless an output column of the same name
overwrites them. All operators process texts of any length without truncation, and return an empty result with the
usual schema for empty input.
"""
