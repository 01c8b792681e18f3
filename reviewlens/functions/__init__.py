"""Column functions that build native Spark expressions, without Python UDFs."""
