"""Source readers for raw lake tables, JSON and CSV documents, messages, and plain files."""
