"""Dry runs that execute a real load on a scratch copy of an exported warehouse and return the result.

They preview what the next run would load, merge or publish, and show that it recovers from a failure,
without modifying the warehouse itself. Each takes a Spark session and an export directory.
"""
