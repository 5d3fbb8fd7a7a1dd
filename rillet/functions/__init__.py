"""Column expressions: text cleaning, number and time parsing, output formats."""
