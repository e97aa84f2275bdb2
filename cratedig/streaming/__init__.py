"""Continuous maintenance of the stores as requests and fetches arrive.

Every stream follows one pattern: each micro-batch is reduced to a partial
result whose merge is a plain min/max aggregate, and that partial is written
to its own ``batch_id`` partition (dynamic partition overwrite).  Reading a
store merges the partials with the same aggregate.  So the final store does
not depend on how rows were split into batches or in which order they came,
and a batch replayed after a restart overwrites its own partition instead of
being applied twice.
"""
