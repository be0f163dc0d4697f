"""Incremental loads of landing files with Structured Streaming.

Each stream reads every file once, whenever it lands; a micro-batch takes all files that are waiting.
Progress is kept in a checkpoint below the cluster's shared checkpoint folder, so a stopped job resumes where it left
off. Derived tables are recomputed for the keys a batch touches and appended as a new version; readers take the latest
version per key. A replayed batch therefore never double-counts.
"""
