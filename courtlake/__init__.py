"""courtlake: a basketball statistics lakehouse built on Spark DataFrames.

Raw inputs (two curated files, scraped list tables and the landed web pages
themselves) become a bronze layer, a silver star schema (five dimensions and
one fact) and gold reporting marts.  Every step is a function of DataFrames so
Catalyst plans the whole job; storage is kept apart in ``courtlake.sources``.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
