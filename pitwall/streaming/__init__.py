"""Structured Streaming jobs over the sensor log and the notification queues.

Every job reads its source as a stream with a declared schema, keeps its progress in a
checkpoint under the warehouse, and writes through ``foreachBatch`` steps that are safe to
replay: a restarted query re-runs its last batch and the written tables end up the same.
"""
