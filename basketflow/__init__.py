"""basketflow: clickstream ingestion, cleaning, contracts and traffic reports on Spark.

The library turns raw web-shop document exports (user profiles, site events,
catalogue entries and a source registry) into checked warehouse tables and three
reports: conversion by country, traffic by product hierarchy and traffic by day.
Every step is a ``DataFrame -> DataFrame`` function built from Spark's built-in
expressions, so Catalyst can push filters to the scan, prune columns and fuse the
cleaning into one code-generated stage. I/O lives only in ``basketflow.sources``
and in the job functions of ``basketflow.plans`` and ``basketflow.streaming``.
"""

__version__ = "0.1.0"
