"""Read extracts and lookups, and write results, on any file system that Spark can access."""
