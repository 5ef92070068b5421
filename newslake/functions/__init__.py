"""Column expressions for dates, numbers, text and serialized values. All but the Python-literal UDF run in the JVM."""
