"""The history match: recommend what the log has already seen in the same situation.

Each *score table* sums line weights per key and cluster. Each *tier* looks a request up in one
table and offers that key's best clusters. The offers are put in tier order, repeats are dropped,
and the list is cut to five.

All tables share one long layout, told apart by `score_table` and with null in the key columns that
a table doesn't use. So the log is scanned once, whatever the number of tables, and all lookups of
a request go through one join. Scores are summed before any shuffle and cut to the best few before
the join.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shortlist.functions.dates import RECENCY_EPOCH, month_index
from shortlist.functions.keys import matches_null_pattern
from shortlist.functions.lists import backfill, coalesce_to_empty, ordered_distinct
from shortlist.functions.weights import BY_MONTH, RECENCY, Weighting, event_weight
from shortlist.operators.joins import Lookup, lookup_join
from shortlist.operators.metrics import aggregate_report_rows
from shortlist.operators.ranking import cluster_rank, top_k_per_key
from shortlist.schema import (
    CITY,
    CLUSTER,
    CLUSTERS,
    COUNTRY,
    DESTINATION,
    DISTANCE,
    EVENT_TIME,
    ID,
    IS_BOOKING,
    LIST_LENGTH,
    LONG,
    PLACE,
    TEXT,
    USER,
    project_log_schema,
)

TABLE = "score_table"
MONTH = "month"
_IS_FIRST = "_is_first"


@dataclass(frozen=True)
class ScoreTable:
    """Summed weights per `keys` and cluster, over lines that have `present` and lack `absent`.

    A key column that isn't in `present` may be null, and then matches another null.
    """

    name: str
    keys: tuple[str, ...]
    weighting: Weighting
    present: tuple[str, ...]
    absent: tuple[str, ...] = ()


@dataclass(frozen=True)
class Tier:
    """Offer the best `limit` clusters of `table` to the requests that lack `request_lacks`.

    The tier is skipped for a request whose key occurs in `blocked_by`.
    """

    table: ScoreTable
    limit: int
    request_lacks: tuple[str, ...] = ()
    blocked_by: ScoreTable | None = None


_VISIT_KEYS = (USER, CITY, DESTINATION)

CITY_DISTANCE_TABLE = ScoreTable(
    "city_distance", (CITY, DISTANCE), BY_MONTH, (CITY, DISTANCE)
)
NO_DISTANCE_TABLE = ScoreTable(
    "no_distance",
    (USER, CITY, *PLACE),
    RECENCY,
    (*_VISIT_KEYS, COUNTRY),
    absent=(DISTANCE,),
)
ANY_CITY_TABLE = ScoreTable(
    "any_city", (USER, *PLACE), RECENCY, (*_VISIT_KEYS, DISTANCE)
)
SAME_CITY_TABLE = ScoreTable(
    "same_city", (USER, CITY, *PLACE), RECENCY, (*_VISIT_KEYS, COUNTRY, DISTANCE)
)

# A city and an exact distance nearly name the hotel, so they come first. The user's own visits
# follow. Those with a distance are left out if the user has searched from this city before: a
# return to one of those hotels would have had the same distance, and been found by the first tier.
TIERS = (
    Tier(CITY_DISTANCE_TABLE, limit=5),
    Tier(NO_DISTANCE_TABLE, limit=4, request_lacks=(DISTANCE,)),
    Tier(ANY_CITY_TABLE, limit=4, blocked_by=SAME_CITY_TABLE),
)


def get_score_keys(tables: Sequence[ScoreTable]) -> list[str]:
    """The key columns of the layout that `tables` share, `score_table` last."""
    widest_first = sorted(tables, key=lambda table: -len(table.keys))
    return [*dict.fromkeys(key for table in widest_first for key in table.keys), TABLE]


def compute_scores(
    lines: DataFrame,
    tables: Sequence[ScoreTable],
    epoch: tuple[int, int] = RECENCY_EPOCH,
    by_month: bool = False,
) -> DataFrame:
    """Fill `tables` in one pass: the `score`, in hundredths, per table, key and cluster."""
    month = F.col(MONTH)
    is_booking = F.col(IS_BOOKING)
    entries = _explode_by_score_table(
        lines.withColumn(MONTH, month_index(F.col(EVENT_TIME), epoch)),
        tables,
        [
            F.when(matches_null_pattern(table.present, table.absent), table.name)
            for table in tables
        ],
        keep=[CLUSTER, MONTH, IS_BOOKING],
    )
    weight = F.coalesce(
        *(
            F.when(
                F.col(TABLE) == table.name,
                event_weight(month, is_booking, table.weighting),
            )
            for table in tables
        )
    )
    groups = [*get_score_keys(tables), CLUSTER, *([MONTH] if by_month else [])]
    return entries.groupBy(*groups).agg(F.sum(weight).alias("score"))


def compute_ranked_scores(lines: DataFrame, tables: Sequence[ScoreTable]) -> DataFrame:
    """`score_lines` with each cluster's `cluster_rank` within its table and key."""
    rank = cluster_rank(get_score_keys(tables), F.col("score"), ties_as_text=True)
    return compute_scores(lines, tables).withColumn("cluster_rank", rank)


def compute_key_purity(
    lines: DataFrame, requests: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """How well `keys` tell the cluster: one row per number of different `clusters` seen at a key.

    `purity` is the share of lines that have their key's most frequent cluster. The row for 0
    clusters is always there, and counts the `requests` whose key is incomplete or unseen.
    """
    of_lines = (
        lines.filter(matches_null_pattern(keys))
        .groupBy(*keys, CLUSTER)
        .count()
        .groupBy(*keys)
        .agg(
            F.count("*").cast("int").alias("clusters"),
            F.sum("count").alias("lines"),
            F.max("count").alias("top_lines"),
        )
    )
    of_requests = requests.groupBy(*keys).agg(F.count("*").alias("requests"))
    unseen = lines.sparkSession.sql("SELECT 0 AS clusters")
    return (
        of_lines.join(of_requests, list(keys), "full")
        .unionByName(unseen, allowMissingColumns=True)
        .fillna(0, ["clusters", "lines", "requests"])
        .groupBy("clusters")
        .agg(
            F.count("top_lines").alias("key_count"),
            F.sum("lines").alias("line_count"),
            F.try_divide(F.sum("top_lines"), F.sum("lines")).alias("purity"),
            F.sum("requests").alias("requests"),
        )
    )


@dataclass(frozen=True)
class Matcher:
    """A cascade of tiers. The default is the three-tier history match."""

    tiers: tuple[Tier, ...] = TIERS
    length: int = LIST_LENGTH
    epoch: tuple[int, int] = RECENCY_EPOCH

    def __post_init__(self):
        roles = [tier.table.name for tier in self.tiers]
        roles += [
            table.name for table in {tier.blocked_by for tier in self.tiers} if table
        ]
        if len(set(roles)) < len(roles):
            raise ValueError(
                "a score table needs a name of its own, and serves one tier or blocks"
            )

    @cached_property
    def tables(self) -> list[ScoreTable]:
        """Every table that some tier reads."""
        used = (
            table
            for tier in self.tiers
            for table in (tier.table, tier.blocked_by)
            if table
        )
        return list(dict.fromkeys(used))

    @cached_property
    def keys(self) -> list[str]:
        """The key columns of `scores`."""
        return get_score_keys(self.tables)

    @property
    def score_schema(self) -> StructType:
        """The schema of `scores` for a typed log."""
        return project_log_schema(
            *self.keys[:-1], CLUSTER, score_table=TEXT, score=LONG
        )

    def match(
        self,
        history: DataFrame,
        requests: DataFrame,
        ids: Sequence[str] = (ID,),
        keep: Sequence[str] = (),
    ) -> DataFrame:
        """Match `requests` against the lines of `history`; see `answer` for the result."""
        return self.answer(self.scores(history), requests, ids, keep)

    def scores(self, history: DataFrame) -> DataFrame:
        """All score tables. Scores of separate parts of a log add up to those of the whole."""
        return compute_scores(history, self.tables, self.epoch)

    def answer(
        self,
        scores: DataFrame,
        requests: DataFrame,
        ids: Sequence[str] = (ID,),
        keep: Sequence[str] = (),
        per: Sequence[str] = (),
    ) -> DataFrame:
        """One row per request, identified by `ids`, also if nothing matches.

        The result has the `ids`, `keep` and `per` columns, the list `clusters`, and `found`: a map
        from table name to the best clusters found there, from which `offers` explains the list.
        """
        carried = [*ids, *keep, *per]
        depth = max(tier.limit for tier in self.tiers)
        best_few = partial(top_k_per_key, k=depth, ties_as_text=True)
        tables = Lookup(
            scores, [*self.keys, *per], match_nulls=True, summarise=best_few
        )
        looked_up = lookup_join(self._probes(requests, carried), tables, spread_by=ids)
        is_hit = F.col("best").isNotNull()
        hits = F.collect_list(F.when(is_hit, F.struct(TABLE, "best")))
        return (
            looked_up.filter(is_hit | F.col(_IS_FIRST))
            .withColumn("hits", hits.over(Window.partitionBy(*ids)))
            .filter(F.col(_IS_FIRST))
            .select(*carried, F.map_from_entries("hits").alias("found"))
            .withColumn(CLUSTERS, self.clusters())
        )

    def backtest(
        self,
        lines: DataFrame,
        cases: DataFrame,
        ids: Sequence[str],
        keep: Sequence[str] = (),
    ) -> DataFrame:
        """Like `match`, but each case sees only the `lines` of months before its own `month`.

        A cluster's running score holds from one of its months until its next. It is copied to just
        those months in between in which some case asks for the key, so the log is aggregated once
        and not once per month. A key has at most one row per cluster and month.
        """
        cases = cases.withColumn(MONTH, month_index(F.col(EVENT_TIME), self.epoch))
        asked = self._probes(cases, [MONTH]).drop(_IS_FIRST).distinct()
        monthly = compute_scores(lines, self.tables, self.epoch, by_month=True)

        of_key = Window.partitionBy(*self.keys)
        over_time = Window.partitionBy(*self.keys, CLUSTER).orderBy(MONTH)
        is_question = F.col(CLUSTER).isNull()
        running = (
            monthly.unionByName(asked, allowMissingColumns=True)
            .withColumn(
                "asked", F.collect_list(F.when(is_question, F.col(MONTH))).over(of_key)
            )
            .filter(~is_question & (F.col(MONTH) < F.array_max("asked")))
            .withColumns(
                {
                    "score": F.sum("score").over(over_time),
                    "until": F.lead(MONTH).over(over_time),
                }
            )
        )
        valid_for = F.filter(
            "asked",
            lambda month: (month > F.col(MONTH))
            & (month <= F.coalesce("until", month)),
        )
        as_of = running.select(
            *self.keys, CLUSTER, "score", F.explode(valid_for).alias(MONTH)
        )
        return self.answer(as_of, cases, ids, keep, per=[MONTH])

    def clusters(self) -> Column:
        """A request's list, from its `found`."""
        offered = (self._offered_by(tier)[CLUSTER] for tier in self.tiers)
        return backfill(*offered, k=self.length)

    def offers(self) -> Column:
        """All that the tiers put forward: structs of cluster, `tier`, `tier_rank` and `score`."""

        def described(number: int, tier: Tier) -> Column:
            return F.transform(
                coalesce_to_empty(self._offered_by(tier)),
                lambda entry, index: F.struct(
                    entry[CLUSTER].alias(CLUSTER),
                    F.lit(number).alias("tier"),
                    (index + 1).alias("tier_rank"),
                    entry["score"].alias("score"),
                ),
            )

        return F.concat(
            *(described(number, tier) for number, tier in enumerate(self.tiers, 1))
        )

    def explain(self, answers: DataFrame) -> DataFrame:
        """Add `offers`, and `placed`: those of them that make up the list, in its order."""
        first_offers = ordered_distinct(
            F.col("offers"), key=lambda offer: offer[CLUSTER]
        )
        return answers.withColumn("offers", self.offers()).withColumn(
            "placed", F.slice(first_offers, 1, self.length)
        )

    def tier_totals(self, answers: DataFrame) -> DataFrame:
        """Per tier, the clusters `offered` and `placed`, and the `requests` where it placed one."""
        offered = [
            coalesce_to_empty(self._offered_by(tier)[CLUSTER]) for tier in self.tiers
        ]
        # What a tier places is what it adds to the length of the list of the tiers before it.
        up_to = (
            backfill(*offered[: index + 1], k=self.length)
            for index in range(len(offered))
        )
        lengths = [F.lit(0), *map(F.size, up_to)]
        sizes = answers.select(
            F.array(*map(F.size, offered)).alias("offered"),
            F.array(*lengths).alias("length"),
        )

        def totals(index: int) -> list[Column]:
            placed = F.col("length")[index + 1] - F.col("length")[index]
            return [
                F.lit(index + 1).alias("tier"),
                F.coalesce(F.sum(F.col("offered")[index]), F.lit(0)).alias("offered"),
                F.coalesce(F.sum(placed), F.lit(0)).alias("placed"),
                F.count_if(placed > 0).alias("requests"),
            ]

        return aggregate_report_rows(
            sizes, [totals(index) for index in range(len(self.tiers))]
        )

    def wanted_keys(self, requests: DataFrame) -> DataFrame:
        """The keys of `scores` that `requests` look up."""
        return self._probes(requests, []).select(*self.keys)

    def touched_requests(self, requests: DataFrame, scores: DataFrame) -> DataFrame:
        """The requests that look up some key of `scores`: those whose list these can change."""
        changed = (
            scores.select(*self.keys).distinct().withColumn("touched", F.lit(True))
        )
        changes = Lookup(changed, self.keys, match_nulls=True)
        probed = lookup_join(self._probes(requests, [ID]), changes, spread_by=[ID])
        return requests.join(probed.filter("touched").select(ID), ID, "left_semi")

    def reweighted(self, old: Weighting, new: Weighting, suffix: str) -> "Matcher":
        """The same cascade with `new` in place of `old`; the changed tables get a name `suffix`."""

        def swap(table: ScoreTable) -> ScoreTable:
            changed = replace(table, name=f"{table.name}_{suffix}", weighting=new)
            return changed if table.weighting == old else table

        tiers = (replace(tier, table=swap(tier.table)) for tier in self.tiers)
        return replace(self, tiers=tuple(tiers))

    def _offered_by(self, tier: Tier) -> Column:
        found = F.col("found")
        offered = F.slice(
            F.try_element_at(found, F.lit(tier.table.name)), 1, tier.limit
        )
        if tier.blocked_by:
            offered = F.when(~F.map_contains_key(found, tier.blocked_by.name), offered)
        return offered

    def _probes(self, requests: DataFrame, keep: Sequence[str]) -> DataFrame:
        """A row for each table in which a request could be found, or one empty row if in none.

        Each request's first row is marked, so that its other rows can be dropped if they miss.
        """
        lacks = {tier.table: tier.request_lacks for tier in self.tiers}
        names = []
        for table in self.tables:
            needed = [key for key in table.keys if key in table.present]
            names.append(
                F.when(matches_null_pattern(needed, lacks.get(table, ())), table.name)
            )
        marked = requests.withColumn("_first", F.coalesce(*names, F.lit("")))
        no_table = F.when(F.col("_first") == "", "")
        probes = _explode_by_score_table(
            marked, self.tables, [*names, no_table], [*keep, "_first"]
        )
        return probes.withColumn(_IS_FIRST, F.col("_first") == F.col(TABLE)).drop(
            "_first"
        )


def _explode_by_score_table(
    rows: DataFrame,
    tables: Sequence[ScoreTable],
    names: Sequence[Column],
    keep: Sequence[str],
) -> DataFrame:
    """One row in the shared layout of `tables` for each of a row's `names` that isn't null."""
    fanned = rows.withColumn(TABLE, F.explode(F.array(*names))).filter(
        F.col(TABLE).isNotNull()
    )

    def masked(key: str) -> Column:
        users = [table.name for table in tables if key in table.keys]
        return F.when(F.col(TABLE).isin(users), F.col(key)).alias(key)

    return fanned.select(*map(masked, get_score_keys(tables)[:-1]), TABLE, *keep)
