"""sparkwright: raw text, JSON and stream sources turned into reports and models on Spark.

The package is organised by concern:

* ``sources``   – reading the raw tables, parsing delimited and JSON lines, quarantine and sinks
* ``functions`` – ``Column -> Column`` building blocks (number parsing, rounding, row means)
* ``operators`` – reusable ``DataFrame -> DataFrame`` operators (profiles, rates, metrics, models)
* ``plans``     – the jobs of each domain (credit, bank, sms, car, mpg, flower, staff, feed, ratings)
* ``streaming`` – Structured Streaming jobs over the feed with checkpointed, exactly-once sinks
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
