"""Table operators: scoring joins and aggregates, numbering, generators."""
