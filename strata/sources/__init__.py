"""Where data lives: input tables, landing files, and versioned table snapshots."""
