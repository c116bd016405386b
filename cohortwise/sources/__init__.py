"""Readers and writers for customer tables, raw CSV exports, result files and saved models."""
