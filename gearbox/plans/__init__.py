"""The analytical jobs: each public function takes ``(spark, base_dir)`` and returns a DataFrame."""
