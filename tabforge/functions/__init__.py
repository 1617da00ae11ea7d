"""Column-to-column functions. All of them compile to built-in Spark expressions."""
