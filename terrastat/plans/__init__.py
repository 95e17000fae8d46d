"""Jobs: one function per published result, each taking (spark, data_dir)."""
