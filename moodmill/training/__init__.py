"""Distributed training: examples stay on the executors, and only model-sized aggregates are collected."""
