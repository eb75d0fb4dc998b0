"""Preparing text for training language models.

Each module holds one operator as ``DataFrame -> DataFrame`` functions, plus a
``*_job(spark, tables)`` function that applies it to the tables in a folder:
near duplicates, repeated passages, main text of web pages, toxicity, quality,
license wording, benchmark leaks, web archives, source mixing and chat examples.
"""
