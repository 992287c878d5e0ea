"""Preparation of text corpora: formatting, de-duplication, filtering,
tokenizing and archiving of documents as Spark jobs."""
