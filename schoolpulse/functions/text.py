"""Column expressions for label mapping, escaping and name search."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 18 reserved characters in chat Markdown.
MARKDOWN_RESERVED = r"([_*\[\]()~`>#+\-=|{}.!])"

# Unicode-aware case-insensitive matching, with line feed as the only line terminator.
_SEARCH_FLAGS = "(?iud)"


def first_match(
    cases: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Return the value of the first case whose condition is true. Null conditions do not match."""
    (condition, value), *remaining_cases = cases
    case_expr = F.when(condition, value)
    for condition, value in remaining_cases:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(default)


def map_labels(
    value: Column, labels: Mapping[object, object], default: object = None
) -> Column:
    """Look up a value in a small static mapping."""
    return first_match(
        ((value == key, label) for key, label in labels.items()), default
    )


def position_in_list(value: Column, order: Sequence[object]) -> Column:
    """Return the 1-based position of ``value`` in ``order``, or null if it is absent."""
    return map_labels(
        value, {label: position for position, label in enumerate(order, 1)}
    )


def escape_markdown(text: Column) -> Column:
    """Escape reserved Markdown characters with a backslash. Null becomes an empty string."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), MARKDOWN_RESERVED, r"\\$1")


def search_pattern(search_text: Column) -> Column:
    """Return a user-supplied regex as a case-insensitive pattern, or null if it is invalid.

    ``rlike`` has no ``try_`` variant, so validate the pattern by compiling it with the same engine.
    """
    pattern = F.concat(F.lit(_SEARCH_FLAGS), search_text)
    return F.try_reflect(F.lit("java.util.regex.Pattern"), F.lit("compile"), pattern)


def matches_search(text: Column, search_text: str | None) -> Column:
    """Check ``text`` for a case-insensitive regex match. An empty search matches everything."""
    return text.rlike(_SEARCH_FLAGS + search_text) if search_text else F.lit(True)
