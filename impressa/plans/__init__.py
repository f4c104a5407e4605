"""Whole jobs over a data folder: planning inputs, allocation, buying plans,
plan history and audits."""
