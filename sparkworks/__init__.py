"""sparkworks: analytics jobs for ratings, graphs, logs, change feeds and calls on Spark.

Every operator takes DataFrames and column names and returns a DataFrame, so the
same transforms serve batch jobs, SQL views and Structured Streaming queries.
Named jobs that bind operators to concrete tables live in ``sparkworks.plans``.
"""

__all__ = ["sources", "operators", "functions", "plans", "streaming"]
