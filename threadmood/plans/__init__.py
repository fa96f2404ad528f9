"""Jobs and predefined queries. Each query takes a SparkSession and a dump directory."""
