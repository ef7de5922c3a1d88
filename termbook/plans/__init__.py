"""Batch jobs, grouped by business area.

In each area, the modules define DataFrame transformations, and ``queries`` connects them to a
directory of input tables. An accompanying ``.sql`` file gives a query's reference implementation in
plain DuckDB SQL, written for clarity rather than speed; the tests compare the two results.
"""
