"""Preparing text corpora for model training: cleaning, de-duplication, screening and encoding."""
