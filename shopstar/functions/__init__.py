"""Column-level helpers shared by the operators: de-duplication, statistics, bins, money and JSON rules."""
