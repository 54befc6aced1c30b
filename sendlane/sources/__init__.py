"""Readers and writers: tables, logs, message records, reports and ledgers."""
