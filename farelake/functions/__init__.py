"""Column expressions that use only built-in Spark functions and run in generated code."""
