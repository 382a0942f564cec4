"""Structured Streaming jobs that read from file sources.

No job uses a watermark, so late-arriving leads and deal versions are never dropped. All jobs resume from
their checkpoint on restart, and batch processing is idempotent.
"""
