"""Real-time shop warehouse on Spark.

Turns an app clickstream topic and a database change-feed topic into detail
facts, dimension tables, five-second summaries and daily dashboard figures.
Every operator is a function from DataFrames to a DataFrame, so the same code
serves batch replays and Structured Streaming micro-batches.
"""

__all__ = ["settings"]
