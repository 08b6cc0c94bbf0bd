"""Millrace: Spark jobs that turn raw API responses in a data lake into typed tables and reports."""

__version__ = "0.1.0"
