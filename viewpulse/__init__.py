"""viewpulse: behavioural and subscription analytics for a video service, on Spark.

The package turns the raw tables of a video service (accounts, catalog titles,
app sessions, the client event log and the plan change log) into engagement
funnels, completion and ad metrics, upgrade conversion, subscription state and
data-quality reports. Every job is a Spark DataFrame plan, so the same code
runs on a laptop and on a cluster.

Layout:

* ``viewpulse.sources``: typed table scans, a snapshot table store and report export.
* ``viewpulse.functions``: column expressions (hash buckets, bands, rules, time and
  percent arithmetic).
* ``viewpulse.operators``: DataFrame-in, DataFrame-out building blocks (plays, funnels,
  plan history as-of joins, gap-free numbering, lifecycle steps, quality checks,
  sampling and sketches).
* ``viewpulse.plans``: the named jobs, each a function of ``(spark, root)`` that reads
  the tables under ``root`` and returns a DataFrame.
* ``viewpulse.streaming``: Structured Streaming versions of ingestion, KPIs, plan
  changes and the session funnel.
"""

__version__ = "0.1.0"
