"""Subscription lifecycle analysis, inferred from orders that don't record their order kind.

Unless stated otherwise, these jobs use only orders with an account and a term of at least one day.
"""
