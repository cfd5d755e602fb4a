"""Text-corpus operators: language, quality, duplicates, contamination, packing, sharding, archives and tokens."""
