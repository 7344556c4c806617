"""Preparing text corpora for training language models, as Spark jobs.

One module per step: quality rules, line and near-duplicate removal, page text
extraction, encoding to token ids, packing, record and web-archive files, exact
vector search and language-model scoring. Each takes and returns DataFrames.
"""
