"""Column expressions: date parsing, calendar fields, number parsing and linear recurrences."""
