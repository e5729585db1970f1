"""DataFrame-to-DataFrame operators: period queries, batch range queries, dictionary encoding, ordering and rollups."""
