"""Storage I/O for the feed, the archive, stored tables and datasets."""
