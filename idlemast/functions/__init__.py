"""Column expressions. All use only Spark built-in functions and support code generation."""
