"""Input readers and output writers for any file system supported by Spark."""
