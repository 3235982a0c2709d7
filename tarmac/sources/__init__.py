"""Readers and decoders: zipped archives, flight lines and daily-folder tables."""
