"""Structured Streaming jobs that keep the measurement tables up to date.

The chain is four restartable queries, each with its own checkpoint::

    landing JSON files -> raw table -> curated table -+-> recent windows table
                                                      +-> weekday table

Raw and curated tables are appended; the recent and weekday tables are
replaced with the whole aggregate after every micro-batch.
"""

__all__ = [
]
