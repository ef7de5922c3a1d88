"""Recurring revenue: snapshots, bridges, rollups and retention.

An order contributes one twelfth of its amount at every month end where
``start_date <= month_end < end_date``. Orders are not deduplicated. Revenue changes only when a
term starts or ends, so these jobs operate on *steps*, the intervals between such changes, and
explode them into monthly rows as late as possible.
"""
