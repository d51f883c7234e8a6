"""Readers for the article tables and raw feature files."""
