"""Named jobs: functions of ``(spark, data_dir)`` returning DataFrames."""
