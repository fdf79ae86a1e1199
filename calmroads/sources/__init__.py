"""Readers and writers: input tables, PBF extracts, stored tables, exports and the catalog."""
