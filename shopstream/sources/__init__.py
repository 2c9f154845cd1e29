"""Readers and writers: raw tables, topic folders, the daily archive, the seen-device set
and the DAU table.  Writers are replay-safe: rerunning a write leaves the data unchanged."""
