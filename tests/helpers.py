"""Helpers shared by the test modules."""


def rows(df, *cols):
    """Collected rows as plain tuples, sorted, for order-insensitive comparison."""
    cols = cols or tuple(df.columns)
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)
