"""DataFrame -> DataFrame operators.  Each takes its input as a DataFrame, so
the same operator serves tables, streams and micro-batches."""
