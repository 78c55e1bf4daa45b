"""Preparing text for language-model training: filtering, scoring, deduplication and formatting.

Each module holds one operator that takes and returns DataFrames, and a job of
``(spark, folder)`` that applies it to the stored tables with production settings.
"""
