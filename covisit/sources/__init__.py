"""Readers and writers: text logs, pair files, dated record folders and the key-value store."""
