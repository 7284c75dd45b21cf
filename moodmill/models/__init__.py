"""Tokenizers and classifiers: values of a fixed size that tasks apply to Arrow batches."""
