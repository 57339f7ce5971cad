"""Reading source tables, landed web pages, and writing layer tables."""
