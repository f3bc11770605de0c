"""Streaming jobs that incrementally update stored tables from library and catalog data.

No job sets a watermark, so late rows are never dropped and the final result is independent of
batch boundaries and arrival order.
"""
