"""Operators that prepare a text corpus for training: cleaning, deduplication, labelling and packing."""
