"""Column-level building blocks: rules, parsing and key assignment."""
