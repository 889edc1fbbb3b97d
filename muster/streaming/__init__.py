"""Tables that are updated incrementally as input files arrive, instead of being rebuilt from the full history.

Snapshots and captures can arrive months late, so these streams use no watermarks and never drop late rows.
Their writes are independent of arrival order and idempotent when a batch is replayed.
"""
