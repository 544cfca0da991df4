"""DataFrame operators: rules, audit, duplicates, references, totals and distribution."""
