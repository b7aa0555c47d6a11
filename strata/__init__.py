"""strata: a layered (Bronze, Silver, Gold) sales warehouse built on Spark DataFrames."""
