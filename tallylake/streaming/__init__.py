"""Structured Streaming jobs that update tables incrementally from out-of-order and arbitrarily late data.

No job uses a watermark, because an old tombstone or a duplicate can arrive at any time. State that grows with the
number of subscriptions is kept in Spark's state store. State that grows with the full history is kept in Parquet
instead, where a micro-batch reads only the days or key buckets that it affects.
"""
