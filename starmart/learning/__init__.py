"""Shared binary classification utilities: encoding, training, scoring, metrics and persistence."""

SEED = 42
