"""Operators that prepare text corpora and web pages for training language models."""
