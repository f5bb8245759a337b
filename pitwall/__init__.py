"""pitwall: a motor-racing and track-weather warehouse built on Spark DataFrames.

Layers:

* ``sources``   -- declared schemas and readers for raw tables, landed files and JDBC extracts.
* ``functions`` -- Column-level helpers: surrogate keys, safe casts, sensor JSON codecs.
* ``operators`` -- table-level building blocks: loads, merges, history, joins, checks.
* ``plans``     -- the warehouse models and jobs composed from those operators.
* ``streaming`` -- Structured Streaming jobs for sensor logs and notification queues.
"""

__version__ = "0.1.0"
