"""SQL fragments for window specifications."""

from collections.abc import Iterable

from tallymill.functions.keys import quoted

# An aggregate with this frame shares one sort and pass with windows that have the same ORDER BY.
WHOLE_PARTITION = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def nulls_last(columns: Iterable[str]) -> str:
    """Return an ``ORDER BY`` list that sorts each column ascending with nulls last."""
    return ", ".join(f"{quoted(column)} NULLS LAST" for column in columns)
