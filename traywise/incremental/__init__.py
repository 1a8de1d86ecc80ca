"""Tables that are updated incrementally from batches of feed records instead of being rebuilt.

Each update writes only the affected rows. Updates are idempotent and batches may overlap, repeat
or arrive out of order, so an interrupted batch is always safe to retry.
"""
