"""Structured Streaming jobs that update results incrementally as product files arrive.

:mod:`shelfmark.streaming.jobs` provides ready-to-run jobs. Each wraps a function that takes a stream and returns a
writer, usable with any source and trigger. No job sets a watermark, because product rows can arrive months late and
must not be dropped. Results are independent of batch boundaries and arrival order, and replaying a batch after a
failure is idempotent.
"""
