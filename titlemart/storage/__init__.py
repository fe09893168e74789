"""Storage for results and intermediate tables on any file system that Spark can access."""
