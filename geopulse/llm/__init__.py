"""Text-corpus operators: preparing documents as training data for language models.

Each module holds one operator that works on any DataFrame with an id and a
text column; ``queries`` applies them to the tables ``documents``,
``benchmark``, ``labels`` and ``pages``. Nothing else in the library needs
this subpackage.
"""
