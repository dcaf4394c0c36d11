"""Structured Streaming jobs that incrementally maintain output tables.

Data can arrive arbitrarily late, so no job sets a watermark or depends on arrival order or micro-batch boundaries.
"""
