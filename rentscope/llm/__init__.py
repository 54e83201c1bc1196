"""Operators that turn a document corpus into training data for language models.

Each module holds one operator that works on any DataFrame with the named columns;
``queries`` applies them to the corpus tables (documents, labels, benchmark,
conversations, embeddings) with production parameters.  Nothing else in the library
imports this subpackage.
"""
