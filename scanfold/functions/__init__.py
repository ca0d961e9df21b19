"""Row-level column expressions that accept columns or column names."""
