"""Readers and writers. Paths may point to any file system accessible from the cluster."""
