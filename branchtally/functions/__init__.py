"""Column expressions: text repair, parsing, business categories, calendar fields and display labels."""
