"""Operators that prepare text and vectors for training: cleaning, near-copies, mixing, packing, search."""
