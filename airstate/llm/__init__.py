"""Preparing text for language-model training: filters, deduplication,
source mixing, tokenisation and nearest-neighbour search over documents."""
