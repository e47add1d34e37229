"""Query plan helpers shared by the operators: materialization, skew handling and yearly totals."""
