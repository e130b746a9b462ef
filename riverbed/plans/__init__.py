"""Batch jobs over the event tables; each is ``job(spark, base_dir) -> DataFrame``."""
