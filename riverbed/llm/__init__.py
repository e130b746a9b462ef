"""Operators for preparing large text corpora: de-duplication, filtering,
tokenization, page text, language-model scores, collocations, chat repair, web
archives and sequence packing.

Each module has one operator over DataFrames and the job that applies it to a
table folder. Inputs follow the tables ``documents(doc_id, text, ...)``,
``pages(page_id, url, html)``, ``embeddings(vec_id, embedding, label)`` and
``labels(doc_id, quality, toxic)``; further columns are ignored.
"""
