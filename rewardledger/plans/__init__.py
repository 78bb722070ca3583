"""End-to-end jobs. Each public function takes ``(spark, root)``, where ``root`` is a folder
holding the input tables as ``<name>.parquet``, and returns the job's result DataFrame."""
