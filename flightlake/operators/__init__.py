"""DataFrame -> DataFrame operators: validation, dedup, history, as-of joins,
splits, evaluation and reports."""
