"""Query plans: one ``(spark, data_dir) -> DataFrame`` function per query, composing the operators."""
