"""Table locations, readers and writers. All paths are Hadoop URIs: local, HDFS or an object store."""
