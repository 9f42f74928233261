"""dropwise: batch analytics on Spark for dated drops of raw feeds.

The library turns dated deliveries of CSV, JSON and XML feeds into
processed and presentation tables, keeps their row history, and builds
reports on top: season standings, long-run dominance rankings, and queue
waiting and service times set against daily weather.

Everything is written with the public DataFrame and Spark SQL APIs so
that Catalyst plans the work and the cluster scales it.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
