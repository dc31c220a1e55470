"""Expressions over ranked lists: arrays inside the jobs, space-separated text in result files."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from shortlist.functions.text import matches
from shortlist.schema import LIST_LENGTH, N_CLUSTERS


def coalesce_to_empty(items: Column) -> Column:
    """Return `items`, or an empty array if it is null."""
    return F.coalesce(items, F.array())


def ordered_distinct(
    items: Column, key: Callable[[Column], Column] | None = None
) -> Column:
    """Deduplicate `items` by key, keeping first occurrences in order and dropping null keys."""
    if key is None:
        return F.array_distinct(F.array_compact(items))
    keys = F.transform(items, key)
    return F.filter(
        items, lambda item, index: F.array_position(keys, key(item)) == index + 1
    )


def backfill(primary: Column, *fallbacks: Column, k: int = LIST_LENGTH) -> Column:
    """Append `fallbacks` to `primary` in order and return the first `k` distinct items."""
    combined = F.concat(*(coalesce_to_empty(items) for items in (primary, *fallbacks)))
    return F.slice(F.array_distinct(combined), 1, k)


def format_ranked_list(items: Column) -> Column:
    """Join `items` with single spaces. An empty or null list becomes an empty string."""
    return F.concat_ws(" ", items.cast("array<string>"))


def split_list_tokens(text: Column) -> Column:
    """Split `text` on spaces into non-empty, unvalidated tokens. Null becomes an empty array."""
    return coalesce_to_empty(F.array_remove(F.split(text, " "), ""))


def parse_ranked_list(text: Column, n_clusters: int = N_CLUSTERS) -> Column:
    """Parse `text` into distinct cluster ids, preserving order and dropping invalid tokens."""
    values = F.transform(
        split_list_tokens(text),
        lambda token: F.when(matches(token, "[0-9]+"), token.try_cast("int")),
    )
    return F.array_distinct(F.filter(values, lambda value: value < n_clusters))


def is_cluster_text(token: Column, n_clusters: int = N_CLUSTERS) -> Column:
    """Check that `token` is a valid cluster id with no sign or leading zeros."""
    in_range = F.coalesce(token.try_cast("int") < n_clusters, F.lit(False))
    return matches(token, "0|[1-9][0-9]*") & in_range


def off_by_one_top_k(ranking: Column, k: int = LIST_LENGTH) -> Column:
    """Return the last item of a full ranking followed by its first `k` - 1 items.

    This reproduces indexing an ascending sort at 0, -1, -2 and so on, for comparison with scores
    that were computed that way.
    """
    return F.concat(F.slice(ranking, -1, 1), F.slice(ranking, 1, k - 1))


def list_position(items: Column, item: Column, k: int = LIST_LENGTH) -> Column:
    """Return the 1-based position of `item` in the first `k` of `items`, or 0 if absent."""
    return F.coalesce(F.array_position(F.slice(items, 1, k), item), F.lit(0))
