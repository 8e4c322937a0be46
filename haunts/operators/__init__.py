"""Generic DataFrame operators: dedup, gap-free numbering, overlap pairs, rule checks."""
