"""Table readers and writers. All schemas are explicit, and writes never overwrite existing files."""
