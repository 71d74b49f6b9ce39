"""DataFrame transforms that are independent of data sources and sinks."""
