"""Table history, point-in-time snapshots and derived changelogs."""
