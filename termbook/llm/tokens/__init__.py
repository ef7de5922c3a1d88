"""Tokenization, decoding and sharding of token ids in training order."""
