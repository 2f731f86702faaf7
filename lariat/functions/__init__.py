"""Native Spark column expressions for numeric values, sparse vectors and LIBSVM text."""
