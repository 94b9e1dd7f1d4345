"""crashlens: road-crash feed loading and analytics on Apache Spark.

The package turns three raw road-crash feeds (crash, vehicle and person
records, every field still text) into typed, year-partitioned tables and
computes summaries, dashboard figures, data-quality reports, version
history, streaming views and learned models from them.  All work is
expressed with the DataFrame API so Catalyst plans it and the cluster
runs it; Python only drives the plans.

Layout:
    functions/  column expressions: NA tokens, lenient parsing, text
                normalization, exact percentages
    sources/    raw feed readers, feed specs, CSV and JDBC connectors
    operators/  reusable DataFrame operators (latest version, top-k,
                upserts, graph iterations, profiling)
    plans/      the jobs: ingest, summaries, dashboard cards, reports
    streaming/  Structured Streaming jobs over the arriving feeds
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
