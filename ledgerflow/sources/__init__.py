"""Readers and writers of the pipeline's files, gunzip, and the distributed document fetcher."""
