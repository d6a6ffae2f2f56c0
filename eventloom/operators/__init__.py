"""DataFrame-to-DataFrame operators: catalog, indexing transform, decoding, store, backfill, metrics."""
