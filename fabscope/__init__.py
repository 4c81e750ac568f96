"""fabscope: Spark jobs for semiconductor process, equipment and device-health analytics.

The package turns five engineering studies (yield root cause, etch recipe
ranking, equipment drift, storage fleet wear-out and reliability tool
attribution) into DataFrame operators whose column names are arguments, so
the same code serves any table with the same roles.

Layout:
    sources    table schemas, loaders, file sources and sinks
    functions  column expressions: p-values, key hashes, NaN handling,
               distributed mid-ranks and exact quantiles
    operators  generic DataFrame -> DataFrame operators
    plans      the study jobs, each a function of (spark, table_dir)
    streaming  Structured Streaming versions of the drift telemetry jobs
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
