"""Column expressions: text cleaning, number and date parsing, keys and HTML."""
