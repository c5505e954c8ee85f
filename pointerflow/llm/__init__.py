"""Preparation of text corpora for training language models.

The operators clean, classify, fingerprint, de-duplicate, tokenise and pack
a table of documents, embeddings or web pages.  Each module holds one
operator as ``DataFrame -> DataFrame`` functions; :mod:`pointerflow.llm.jobs`
applies them to a folder of tables.  Nothing outside this package imports it.
"""
