"""Operators that prepare text corpora for training language models, each with a job over a data folder."""
