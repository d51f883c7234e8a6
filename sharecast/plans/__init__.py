"""End-to-end jobs. Each takes ``(spark, base_dir)``, reads the tables of that folder and returns
a result DataFrame; jobs that must leave a table behind write it under the session's checkpoint
folder and return the written table."""
