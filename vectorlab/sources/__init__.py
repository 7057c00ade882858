"""Readers and writers for vector text, centers and result tables."""

from vectorlab.sources.lines import (
    default_dataset,
    distinct_lines,
    ingest_seed_lines,
    parse_vectors,
    read_center_file,
    read_centers,
    read_text_lines,
    read_vector_file,
    read_vectors,
    with_parsed,
)
from vectorlab.sources.sinks import (
    epsilon_path,
    read_text_file,
    write_center_files,
    write_centers,
    write_table,
)

__all__ = [
    "default_dataset",
    "distinct_lines",
    "epsilon_path",
    "ingest_seed_lines",
    "parse_vectors",
    "read_center_file",
    "read_centers",
    "read_text_file",
    "read_text_lines",
    "read_vector_file",
    "read_vectors",
    "with_parsed",
    "write_center_files",
    "write_centers",
    "write_table",
]
