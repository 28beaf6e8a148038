"""Streaming jobs that incrementally update tables from status changes and signups.

Status changes can arrive months late, out of order and duplicated, and none may be dropped. A
watermark would drop late events, and without one Spark's state store would grow unbounded. These
jobs therefore keep their state in the partitioned tables and apply each micro-batch as an
idempotent merge. Combined with the stream's checkpoint, this gives exactly-once semantics.
"""
