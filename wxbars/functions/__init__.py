"""Column helpers: text parsing, bar arithmetic and grid-cell reductions."""
