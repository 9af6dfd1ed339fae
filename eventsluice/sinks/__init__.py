"""Output sinks: partitioned, file-based tables grouped into datasets."""
