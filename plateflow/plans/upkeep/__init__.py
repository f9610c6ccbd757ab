"""Table maintenance jobs: loads, rebuilds, inserts, deletes and the full replay."""
