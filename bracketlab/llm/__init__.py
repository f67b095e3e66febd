"""Training-data jobs over large text, page and vector tables.

Each module holds one operator; ``runs`` has an entry point per query. Shared parts:
``words`` (word hashes of whole Arrow batches), ``encoding`` (tokenizer wrapper),
``graph`` (connected components) and ``storage`` (tables in the shared scratch folder).
"""
