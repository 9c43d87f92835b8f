"""Streaming queries that incrementally update stored tables.

None of them sets a watermark, because late data must never be dropped. Each can be restarted with
the same output directory without losing or duplicating data.
"""
