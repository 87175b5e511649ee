"""eventlens: event-log and telemetry analytics on Spark.

Plain functions from DataFrames to DataFrames, built on Spark SQL and
Structured Streaming:

* ``plans.web_access``  - top pages, per-user visits, sliding-window hit counts
* ``plans.records``     - record decoding and count-based window sums
* ``plans.sensors``     - moving averages, as-of context and coherence alarms
* ``plans.liveness``    - client liveness from heartbeats, with or without a cap
* ``plans.series``      - neighbour smoothing of ordered series

``operators`` holds the reusable building blocks (ordered numbering, as-of
joins, count windows, sketches), ``sources`` the typed readers, ``functions``
column-level codecs and ``streaming`` the stream runners and keyed state.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming", "session"]
