"""DataFrame operators that are robust to heavily skewed keys."""
