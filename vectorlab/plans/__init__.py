"""Table-level jobs and reports over point, seed, round and record tables."""
