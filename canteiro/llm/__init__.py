"""Preparing text corpora for language-model training, on Spark.

Each module holds one operator over a table of documents or web pages:
language identification, exact and near de-duplication, benchmark
decontamination, toxicity scoring, secret scanning, main-text extraction,
web-archive reading and writing, sharding, and packing into fixed-length
training sequences. ``queries`` applies each to the tables of a data folder.
"""
