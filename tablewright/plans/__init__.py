"""End-to-end jobs. Each takes DataFrames and an output folder; a rerun overwrites its outputs."""
