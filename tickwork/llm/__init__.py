"""Preparation of text corpora for training language models.

Language identification, quality scoring, fingerprints, license and secret
scans, exact and near de-duplication, source mixing, tokenisation and URL
filtering, each as a function from DataFrame to DataFrame. ``jobs`` applies
them to a folder of Parquet tables.
"""
