"""Row-level DataFrame operators: cleaning, pivot and merge, spatial joins, summaries."""
