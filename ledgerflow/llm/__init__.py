"""Preparing text corpora for training language models.

Each module holds one operator: a function from a DataFrame of documents to a DataFrame, and the
job that applies it to a folder of tables. Texts are handled whole, in bounded slices inside the
tasks; Spark partitions, shuffles and joins the work.
"""
