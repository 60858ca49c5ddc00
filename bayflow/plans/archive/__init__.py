"""Archive maintenance: inventory, merging, compaction and retention."""
