"""Counting, encoding and decoding tokens with a byte-level BPE vocabulary."""
