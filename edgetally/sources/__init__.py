"""Readers for tables, log files, the name table and notifications."""
