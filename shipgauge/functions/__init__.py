"""Column expressions: parsing, business rules, ratios, date labels and supplier grades."""
