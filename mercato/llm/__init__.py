"""Preparing text for training language models: near duplicates, repeated passages, filters, mixing, packing."""
