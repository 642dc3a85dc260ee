"""Readers and writers: statement export files, the typed ledger and shared storage."""
