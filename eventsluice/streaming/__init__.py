"""Structured Streaming jobs: consumers and the tables maintained incrementally alongside them.

No job uses a watermark, because arbitrarily late events must still load. Every job accepts ``every``, a
trigger interval such as ``"1 minute"`` that keeps it running. By default it processes available data and stops.
"""
