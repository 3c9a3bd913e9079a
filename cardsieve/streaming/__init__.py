"""Structured Streaming jobs that incrementally update tables as files arrive.

No job uses a watermark, so late data is never dropped. Each job stores its checkpoint next to its
tables and resumes from it when restarted with the same output directory. State is kept in Spark's
state store or merged on read, so the cost of a micro-batch depends only on its own rows.
"""
