"""Readers and writers for input tables, raw CSV files, exports and restartable outputs."""
