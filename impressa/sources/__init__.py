"""Readers and writers: forecast tables, plan files, reports."""
