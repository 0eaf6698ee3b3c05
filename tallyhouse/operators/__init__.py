"""General-purpose DataFrame operators that Spark lacks or would otherwise run in a single task."""
