"""Corpus preparation for language-model training data.

Operators over a table of documents (doc_id, text, source, lang ...): token
totals, sequence packing, main-text extraction from web pages, licence and
secret scans, SentencePiece encoding, exact and near duplicates, exact vector
search and a quality classifier.  ``jobs`` names one job per operator over a
folder of tables.
"""
