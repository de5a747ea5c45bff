"""delayscope: analytics over school-bus delay and breakdown reports on Spark.

The package turns a raw incident feed (weekly CSV exports or a report table)
into a cleaned incident table, profiles it, reports trends by calendar period,
route and borough, keeps report versions current, and trains a random forest
that predicts delay length.  Every job is a plain function from DataFrames to
DataFrames built on Spark SQL and MLlib, so Catalyst plans the work.

Subpackages:

* ``functions`` -- column expressions (delay text, incident times, company names,
  CSV fields); they run inside whole-stage code generation.
* ``operators`` -- reusable DataFrame operators (cleaning steps, grouped means,
  peak rows, profiling, ordered sequences, exact quantiles, graph components,
  report versions).
* ``sources`` -- the CSV export feed: parsing, type inference, incremental loads
  and the single-file CSV sink.
* ``ml`` -- features, the keyed split and random-forest training.
* ``plans`` -- the named jobs, each ``(spark, data_dir) -> DataFrame``.
* ``streaming`` -- Structured Streaming versions of the feed jobs.
"""

__version__ = "0.1.0"
