"""Column expressions: text cleaning and redaction, reply parsing, sales parsing and scoring, HTML text."""
