"""Study jobs. Each public function takes ``(spark, table_dir)``, reads the
tables it needs from ``table_dir`` and returns a lazy DataFrame."""
