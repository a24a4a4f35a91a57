"""Storage for job output: plain Parquet and CSV folders on any Hadoop file system."""
