"""DataFrame operators: cleaning, comparison, rules, parsing, extraction, assembly."""
