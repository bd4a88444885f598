"""Column expressions used by the operators.  All are built-in Spark
expressions, so they stay inside whole-stage code generation and run the same
way in batch and streaming plans."""
