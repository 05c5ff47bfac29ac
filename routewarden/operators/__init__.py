"""Domain-independent DataFrame operators that maintain parallelism on skewed keys."""
