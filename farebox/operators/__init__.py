"""``DataFrame -> DataFrame`` operators of the study, built from native Spark expressions."""
