"""Sinks: files, key-value hashes, document indexes, relational upserts and message topics.

Each connector is split into the payload (a DataFrame, built and tested like
any other query) and a thin transport that writes it. Transports write from
the executors, one client per task, and are replay-safe: rewriting the same
rows leaves the target unchanged.
"""
