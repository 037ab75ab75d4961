"""Typed readers and writers for the five base tables and report datasets."""
