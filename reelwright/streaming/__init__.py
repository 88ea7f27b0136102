"""Tables that are incrementally updated from streams.

Each micro-batch is merged into a ``Store`` in one release, applying only records newer than the stored
state. Batches can therefore arrive in any size and order, late data is always accepted, and replaying
a batch after a restart is idempotent. Each stream needs its own store.
"""
