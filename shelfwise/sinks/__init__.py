"""Writers: named exports, run-partitioned history, state files and tables."""
