"""Feed readers, writers, catalog tables and views."""
