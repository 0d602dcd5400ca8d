"""Jobs that prepare text and embedding corpora for language-model training.

Each module holds one operator with a general interface; ``queries`` applies the operators to
the standard tables (``documents``, ``embeddings``, ``pages``, ``labels``).
"""
