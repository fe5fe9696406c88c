SELECT * FROM $builtin_counts
