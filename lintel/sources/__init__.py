"""Data sources and sinks: input tables, files, the lake, snapshots and the warehouse."""
