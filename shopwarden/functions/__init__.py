"""Column expressions for text, timestamps, JSON, product titles and addresses."""
