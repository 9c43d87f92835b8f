"""Column expressions: string predicates, parsers, calendar labels and exact ratios."""
