"""Structured Streaming jobs: running word counts, airport traffic and
customer spend kept current as rows arrive, and an exactly-once ingest of
daily order files.

Progress lives in each query's checkpoint folder, so a stopped job resumes
where it left off: the file source records which files it has read, the
state store keeps the running aggregates, and a batch that failed before
its commit is replayed and rewrites the same result.
"""
