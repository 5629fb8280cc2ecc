"""Column expressions. All use only Spark built-in functions and are safe in ANSI mode."""
