"""Training-data preparation: text corpora cleaned, deduplicated, tokenized and packed.

The modules work on any DataFrame with an id and a text column; ``jobs`` binds
them to the ``documents``, ``pages``, ``benchmark`` and ``labels`` tables.
"""
