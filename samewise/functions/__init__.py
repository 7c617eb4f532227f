"""Column expressions. All use only Spark built-in functions, except the MinHash signature."""
