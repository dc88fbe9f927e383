"""Structured Streaming jobs that update tables incrementally as source files arrive.

No job sets a watermark: rows can arrive over a year late, and one mistyped future date would
advance it past all valid dates. Results don't depend on arrival order, batch sizes or restarts.
"""
