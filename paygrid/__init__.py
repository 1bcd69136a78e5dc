"""paygrid: workforce and payroll analytics on Spark.

The library computes month-end pay with daily overtime, judges hires, moves,
leaves and time cards against seat limits and weekday shift quotas, checks
keys and relationships across the workforce tables, and produces vacancy,
leave, attendance and per-department pay reports.  Every job is a function
from DataFrames (or a folder of Parquet tables) to a DataFrame, so Catalyst
plans the whole job and the work runs on the executors.

Subpackages:

* ``sources``   -- table specifications, typed loading, feeds and sinks.
* ``functions`` -- column expressions shared by the jobs (paid hours, dates).
* ``operators`` -- generic building blocks: collapsing copies, lowest id per
  key, skew-tolerant running counts, first-failing-reason verdicts and
  fixed-point iteration for order-dependent decisions.
* ``plans``     -- the jobs themselves, grouped by business area.
* ``streaming`` -- Structured Streaming versions of the arrival-time rules.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
