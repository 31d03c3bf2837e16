"""Text indexing and keyed-record summaries on Spark DataFrames."""
