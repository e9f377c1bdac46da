"""Preparation of large text corpora for training language models."""
