"""DataFrame-to-DataFrame building blocks: joins, merges and shaping."""
