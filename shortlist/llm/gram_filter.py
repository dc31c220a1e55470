"""A q-gram bitmap filter that prunes most dissimilar text pairs, with no false negatives.

One edit changes at most q of the longer text's q-grams. Every other q-gram also occurs in the
shorter text, at about the same relative position. Each text is therefore split into equal zones,
and each (q-gram, zone) pair is hashed to a bit. If more than q * k bits of the longer text are
missing from the shorter text's `reach` bitmap, their edit distance exceeds k. Hash collisions can
only lower that count.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_EPSILON = 1e-9


@dataclass(frozen=True)
class QGramFilter:
    """A filter on bitmaps of `longs` 64-bit words. Sizes affect only the false positive rate."""

    q: int
    zones: int
    longs: int

    def bitmaps(self, forms: DataFrame, max_edit_ratio: float) -> DataFrame:
        """Add the `own` and `reach` bitmaps to `forms`, which needs `node`, `form` and `length`.

        `reach` sets each q-gram's bit for every zone it could occupy in a text that is at least as
        long and whose edit distance is at most `max_edit_ratio` times that text's length.
        """
        position = F.col("at") / F.col("length")
        zone = F.col("zone")
        min_position = (
            position - max_edit_ratio * F.greatest(position, F.lit(0.5)) - _EPSILON
        )
        max_position = (
            position + max_edit_ratio * F.greatest(1 - position, F.lit(0.5)) + _EPSILON
        )
        grams = F.regexp_extract_all("form", F.lit(f"(?=(.{{{self.q}}}))."), 1)
        mask = F.expr("shiftleft(1L, int(bit % 64))")
        sparse_bitmaps = (
            forms.select("node", "length", F.posexplode(grams).alias("at", "gram"))
            .withColumn(
                "zone",
                F.explode(
                    F.sequence(self._zone(min_position), self._zone(max_position))
                ),
            )
            .withColumn("bit", F.pmod(F.xxhash64("gram", "zone"), 64 * self.longs))
            .groupBy("node", F.expr("int(bit div 64)").alias("index"))
            .agg(
                F.bit_or(F.when(zone == self._zone(position), mask)).alias("own"),
                F.bit_or(mask).alias("reach"),
            )
            .select("node", F.struct("index", F.struct("own", "reach")).alias("entry"))
            .groupBy("node")
            .agg(F.map_from_entries(F.collect_list("entry")).alias("filled"))
        )
        indices = f"sequence(0, {self.longs - 1})"
        dense_bitmaps = {
            name: F.expr(f"transform({indices}, n -> coalesce(filled[n].{name}, 0L))")
            for name in ("own", "reach")
        }
        return (
            forms.join(sparse_bitmaps, "node", "left")
            .withColumns(dense_bitmaps)
            .drop("filled")
        )

    def columns(self, bitmap: str) -> list[str]:
        """Return SQL expressions that flatten `own` or `reach` into columns for `may_be_within`."""
        return [
            f"coalesce({bitmap}[{n}], 0L) AS {bitmap}_{n}" for n in range(self.longs)
        ]

    def may_be_within(self, max_edits: Column) -> Column:
        """Check whether `own` (longer text) and `reach` (shorter) allow a match within `max_edits`."""
        missing_bits = _balanced_sum(
            [f"bit_count(own_{n} & ~reach_{n})" for n in range(self.longs)]
        )
        return F.expr(missing_bits) <= max_edits.cast("long") * self.q

    def _zone(self, relative_position: Column) -> Column:
        return F.greatest(
            F.lit(0),
            F.least(F.floor(relative_position * self.zones), F.lit(self.zones - 1)),
        )


def _balanced_sum(terms: Sequence[str]) -> str:
    """Build a balanced SQL sum. Chaining hundreds of terms would nest too deeply for the planner."""
    middle = len(terms) // 2
    return (
        f"({_balanced_sum(terms[:middle])} + {_balanced_sum(terms[middle:])})"
        if middle
        else terms[0]
    )
