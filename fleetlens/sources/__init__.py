"""Readers and writers of fleet tables, agent reports, logs and asset sheets."""
