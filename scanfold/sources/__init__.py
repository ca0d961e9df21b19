"""Data sources and sinks: input tables, file trees, output tables and the ledger."""
