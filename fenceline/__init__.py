"""Customer value, post engagement and boosted-tree scoring jobs for Apache Spark."""

__version__ = "0.1.0"
