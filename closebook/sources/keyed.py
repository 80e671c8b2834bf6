"""Merge-on-read tables with one row per key, supporting small updates without a full rewrite.

An update is stored as a revision: retracted rows have `sign` -1 and inserted rows have `sign` 1.
Downstream aggregates are maintained incrementally by summing these signed rows.
"""

from collections.abc import Iterator, Sequence
from itertools import groupby, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, max_by, struct
from pyspark.sql.types import IntegerType, StructType

from closebook.operators.joins import estimated_bytes, skew_join
from closebook.operators.rows import union_by_name
from closebook.operators.sieve import split_by_bloom_filter
from closebook.sources.layout import cluster_for_write
from closebook.sources.stripes import STRIPE, StripePartitioner, PruningFilter
from closebook.sources.versioned import Commit, CommitKind, VersionedTable

SIGN = "sign"
_COMMIT_NUMBER = "commit_number"
# Small pages let a lookup skip most of a sorted file.
_PARQUET_PAGE_OPTIONS = {"parquet.page.row.count.limit": 2048}


class KeyedTable(VersionedTable):
    """A table stored as a full commit plus subsequent revisions.

    Once `fold_after` revisions accumulate, they are compacted into one digest, or into a new full
    commit if they have reached half the size of the current one. A large table is therefore
    rewritten only after a comparably large change.

    Every file is sorted by the `stripe` column, and large full commits and digests are also
    partitioned by stripe, so a lookup scans only the ranges around its keys regardless of table
    size. A Bloom filter is applied before the join, so few non-matching rows are shuffled.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType | str,
        key: Sequence[str],
        stripe: StripePartitioner | None = None,
        min_stripe_rows: int = 100_000,
        fold_after: int = 100,
    ):
        super().__init__(spark, location, schema)
        self.key = list(key)
        self._stripe = stripe
        self._min_stripe_rows = min_stripe_rows
        self._fold_after = fold_after

    def replace(self, df: DataFrame, number: int | None = None, **options) -> None:
        self._write(self._typed(df), CommitKind.FULL, number, **options)

    def revise(self, changes_df: DataFrame, number: int | None = None) -> None:
        """Commit signed rows as a revision. Keys in it with no row of sign 1 are deleted."""
        number = self._next_number() if number is None else number
        self._write(
            self._typed(changes_df, SIGN, f"{number} AS {_COMMIT_NUMBER}"),
            CommitKind.REVISION,
            number,
        )
        *revisions, full_commit = self._current()
        if len(revisions) < self._fold_after:
            return
        revisions_df = self._load_revisions(revisions)
        if 2 * estimated_bytes(revisions_df) < estimated_bytes(
            self._load(full_commit, self.schema)
        ):
            self._write(self._last_mentions(revisions_df), CommitKind.DIGEST, number)
        else:
            self.compact()

    def compact(self) -> None:
        """Compact the revisions into a new full commit. The data and version are unchanged."""
        self.replace(self.read(), self.version)

    def read(self) -> DataFrame:
        *revisions, full_commit = self._current()
        if not revisions:
            return super().read()
        revisions_df = self._load_revisions(revisions)
        changed_keys_df = revisions_df.select(*self.key).distinct()
        base_df, in_affected_stripe = self._load(full_commit, self.schema), lit(True)
        if STRIPE in base_df.columns:
            in_affected_stripe = col(STRIPE).isin(
                *self._stripe.around(changed_keys_df).stripes
            )
        affected_df, unaffected_df = (
            base_df.filter(predicate).select(*self.schema.names)
            for predicate in (in_affected_stripe, ~in_affected_stripe)
        )
        unmatched_df, candidates_df = split_by_bloom_filter(
            affected_df, revisions_df.select(*self.key)
        )
        join_conditions = [
            expr(
                f"stored.{name} {'<=>' if self.schema[name].nullable else '='} touched.{name}"
            )
            for name in self.key
        ]
        unchanged_df = candidates_df.alias("stored").join(
            changed_keys_df.alias("touched"), join_conditions, "left_anti"
        )
        return (
            unaffected_df.union(unmatched_df)
            .union(unchanged_df)
            .union(self._newest(revisions_df))
        )

    def lookup(self, keys_df: DataFrame, lower_bound: int | None = None) -> DataFrame:
        """Return the current rows that match `keys_df` on its columns, which must be immutable.

        If the stripe column never decreases for a key, `lower_bound` may set an inclusive minimum.
        """
        *revisions, full_commit = self._current()
        has_full_key = set(self.key) <= set(keys_df.columns)

        def filter_by_keys(df: DataFrame) -> DataFrame:
            _, candidates_df = split_by_bloom_filter(df, keys_df)
            if has_full_key:
                return candidates_df.join(keys_df, keys_df.columns, "left_semi")
            return skew_join(
                candidates_df,
                keys_df,
                keys_df.columns,
                self.key,
                how="left_semi",
                sample_from=df,
            )

        meets_lower_bound = (
            lit(True)
            if lower_bound is None
            else col(self._stripe.column) >= lower_bound
        )
        pruning_filter = self._around(keys_df)
        base_df = self._load(full_commit, self.schema).filter(meets_lower_bound)
        if not revisions:
            return filter_by_keys(
                _apply_pruning_filter(base_df, pruning_filter)
            ).select(*self.schema.names)
        revisions_df = self._load_revisions(revisions, pruning_filter).filter(
            meets_lower_bound
        )
        if has_full_key and STRIPE in base_df.columns:
            # Keys found in a revision do not need to be looked up in the full commit.
            pruning_filter = self._around(
                keys_df.join(filter_by_keys(revisions_df), self.key, "left_anti")
            )
        signed_base_df = _apply_pruning_filter(base_df, pruning_filter).selectExpr(
            "*", f"1 AS {SIGN}", f"-1 AS {_COMMIT_NUMBER}"
        )
        return self._newest(filter_by_keys(signed_base_df.union(revisions_df)))

    def revisions_after(self, number: int) -> Iterator[tuple[int, DataFrame]]:
        """Yield the commit number and signed rows of each revision after `number`, oldest first."""
        newer_commits = takewhile(
            lambda commit: commit.number > number, self._commits()
        )
        for commit in reversed(
            [commit for commit in newer_commits if commit.kind is CommitKind.REVISION]
        ):
            yield commit.number, self._load_revisions([commit]).drop(_COMMIT_NUMBER)

    def _around(self, keys_df: DataFrame) -> PruningFilter | None:
        can_prune = self._stripe is not None and self._stripe.column in keys_df.columns
        return self._stripe.around(keys_df) if can_prune else None

    def _write(
        self, df: DataFrame, kind: CommitKind, number: int | None, **options
    ) -> None:
        partition_by = []
        if self._stripe is not None:
            with_stripe_df = df.withColumn(STRIPE, self._stripe.number())
            if kind is not CommitKind.REVISION:
                clustered_df = cluster_for_write(
                    with_stripe_df, STRIPE, self._min_stripe_rows
                )
                if clustered_df is not None:
                    df, partition_by = clustered_df, [STRIPE]
            df = df.sortWithinPartitions(*partition_by, self._stripe.column)
        self._commit(df, kind, number, partition_by, **_PARQUET_PAGE_OPTIONS, **options)

    def _load_revisions(
        self, commits: Sequence[Commit], pruning_filter: PruningFilter | None = None
    ) -> DataFrame:
        """Load the commits' signed rows. A digest is read separately, as it may be partitioned."""
        schema = (
            StructType(list(self.schema))
            .add(SIGN, IntegerType())
            .add(_COMMIT_NUMBER, IntegerType())
        )
        commits_by_kind = groupby(commits, lambda commit: commit.kind)
        path_groups = (
            [commit.location for commit in group] for _, group in commits_by_kind
        )
        reader = self.spark.read.schema(schema)
        return union_by_name(
            _apply_pruning_filter(reader.parquet(*paths), pruning_filter)
            for paths in path_groups
        )

    def _last_mentions(self, changes_df: DataFrame) -> DataFrame:
        """Return the latest change per key. Within a commit, an insert overrides a retraction."""
        sort_key = expr(f"4L * {_COMMIT_NUMBER} + {SIGN}")
        latest_change = max_by(
            struct(*self.schema.names, SIGN, _COMMIT_NUMBER), sort_key
        )
        return (
            changes_df.groupBy(*self.key)
            .agg(latest_change.alias("row"))
            .select("row.*")
        )

    def _newest(self, changes_df: DataFrame) -> DataFrame:
        return (
            self._last_mentions(changes_df)
            .filter(col(SIGN) > 0)
            .drop(SIGN, _COMMIT_NUMBER)
        )


def _apply_pruning_filter(
    df: DataFrame, pruning_filter: PruningFilter | None
) -> DataFrame:
    return (df if pruning_filter is None else df.filter(pruning_filter.of(df))).drop(
        STRIPE
    )
