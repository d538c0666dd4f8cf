"""Readers and writers: message logs, text archives, lookups and stored tables."""
