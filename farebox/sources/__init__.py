"""Typed readers and writers of the study's tables."""
