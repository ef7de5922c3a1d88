"""Streaming jobs that update tables incrementally as orders arrive.

Orders can be backdated arbitrarily, so the streams use no watermarks and never drop late data. The
final tables are independent of arrival order and micro-batch boundaries.
"""
