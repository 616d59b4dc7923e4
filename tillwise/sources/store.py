"""Parquet-backed result tables with atomic, idempotent writes.

Each write goes to a new subdirectory and is committed only once its marker file exists, so readers never see partial
output and nothing is overwritten. A write may have a label, such as a delivery name, that acts as an idempotency key:
a second write with the same label is skipped. A table supports one writer at a time, and that writer can delete only
the directories it created.

Small commits are merged by tiered compaction, so both the number of directories a reader opens and the number of
times a row is rewritten grow logarithmically with the number of commits.
"""

import json
import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, substring
from pyspark.sql.types import StructType

from tillwise.operators.joins import join_lookup
from tillwise.sources import files

# Number of commits in one tier that are compacted into a single commit in the next tier.
MERGE_FACTOR = 16

_MARKER = "_commit.json"
_LABEL = re.compile(r"[A-Za-z0-9_.-]*")
_FOLDER = re.compile(
    rf"commit=(\d{{8}})-(replace|append|upsert)(\d*)-({_LABEL.pattern})-[0-9a-f]{{8}}"
)


@dataclass(frozen=True)
class Commit:
    """Metadata for a single write."""

    number: int
    kind: str
    tier: int
    label: str
    path: str


class Table:
    """A persisted table that supports full replacement and either ``append`` or ``upsert``, but not a mix of both."""

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        self.spark = spark
        self.path = path
        self.partition_by = list(partition_by)
        self._own_folders: dict[str, list[str]] = {}

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self.commits())

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return any(
            commit.label == label and self._finished(commit)
            for commit in self._attempts()
        )

    def commits(self, before: str | None = None) -> list[Commit]:
        """Return the active commits, oldest first: the latest replace and later commits not yet compacted away."""
        attempts = takewhile(
            lambda commit: commit.label != before or not self._finished(commit),
            self._attempts(),
        )
        active = []
        for commit in reversed(list(attempts)):
            is_compacted = (
                active
                and commit.number > active[0].number - MERGE_FACTOR ** active[0].tier
            )
            if not is_compacted and self._finished(commit):
                active.insert(0, commit)
                if commit.kind == "replace":
                    break
        return active

    def superseded(self) -> list[str]:
        """Return the paths of replaced, compacted or abandoned writes, which a retention policy may expire."""
        active = self.commits()
        older = (
            commit
            for commit in self._attempts()
            if active and commit.number < active[-1].number
        )
        return [commit.path for commit in older if commit not in active]

    def read(self, before: str | None = None, where: Column | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding the commit labelled ``before``.

        ``where`` must match either all rows of a key or none. Filters on partition columns enable partition pruning.
        """
        commits = self.commits(before)
        if not commits:
            raise FileNotFoundError(f"No table at {self.path}")
        return self._rows(commits, where)

    def replace(
        self,
        df: DataFrame,
        label: str = "",
        write: Callable[[DataFrame, str], None] | None = None,
    ) -> None:
        """Replace the table's contents with ``df``. Pass ``write`` to use a format other than Parquet."""
        self._commit("replace", df, label, write=write)

    def append(self, df: DataFrame, label: str = "") -> None:
        """Append ``df`` to the table."""
        self._commit("append", df, label)

    def upsert(self, df: DataFrame, key: Sequence[str], label: str = "") -> None:
        """Upsert ``df``, replacing all existing rows for each key it contains. Key matching is null-safe."""
        self._commit("upsert" if self.exists() else "replace", df, label, key)

    def take_back(self, label: str) -> None:
        """Roll back this instance's writes under ``label``, committed or not. No later write may depend on them."""
        for commit_dir in self._own_folders.pop(label, []):
            # Delete the marker first so that readers ignore a partially deleted directory.
            files.remove(self.spark, f"{commit_dir}/{_MARKER}")
            files.remove(self.spark, commit_dir)

    def _rows(self, commits: list[Commit], where: Column | None = None) -> DataFrame:
        metadata = json.loads(
            files.read_text(self.spark, f"{commits[-1].path}/{_MARKER}")
        )
        schema = StructType.fromJson(metadata["schema"])
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        rows = reader.parquet(*(commit.path for commit in commits)).filter(
            lit(True) if where is None else where
        )
        if commits[-1].kind == "upsert" and "commit" in rows.columns:
            rows = _get_latest_per_key(rows, metadata["key"], commits[0].number)
        return rows.select(schema.names)

    def _with_full_tiers(
        self, df: DataFrame, commits: list[Commit], key: Sequence[str]
    ) -> tuple[DataFrame, int]:
        """Compact ``df`` with the latest commits of any tiers it fills, and return the result and its tier."""
        tier, n_merged = 0, 0
        tiers = [
            commit.tier for commit in reversed(commits) if commit.kind != "replace"
        ]
        while tiers[n_merged : n_merged + MERGE_FACTOR - 1] == [tier] * (
            MERGE_FACTOR - 1
        ):
            tier = tier + 1
            n_merged = n_merged + MERGE_FACTOR - 1
        if not tier:
            return df, 0
        existing = self._rows(commits[-n_merged:])
        if key:
            changed_keys = df.select(struct(*key).alias("_key")).distinct()
            existing = join_lookup(
                existing.withColumn("_key", struct(*key)),
                changed_keys,
                "_key",
                "left_anti",
            ).drop("_key")
        return df.unionByName(existing).hint("rebalance", *self.partition_by), tier

    def _attempts(self) -> list[Commit]:
        matches = filter(
            None, map(_FOLDER.fullmatch, files.list_names(self.spark, self.path))
        )
        return [
            Commit(int(m[1]), m[2], int(m[3] or 0), m[4], f"{self.path}/{m[0]}")
            for m in matches
        ]

    def _finished(self, commit: Commit) -> bool:
        return files.exists(self.spark, f"{commit.path}/{_MARKER}")

    def _commit(
        self,
        kind: str,
        df: DataFrame,
        label: str,
        key: Sequence[str] = (),
        write: Callable[[DataFrame, str], None] | None = None,
    ) -> None:
        if not _LABEL.fullmatch(label):
            raise ValueError(
                f"A label may hold only letters, digits, '_', '.' and '-', not {label!r}"
            )
        if label and self.has(label):
            return
        commits = self.commits()
        if commits and {kind, commits[-1].kind} == {"append", "upsert"}:
            raise ValueError(f"{self.path} grows by {commits[-1].kind}, not by {kind}")
        commit_number = commits[-1].number + 1 if commits else 1
        df, tier = (
            (df, 0) if kind == "replace" else self._with_full_tiers(df, commits, key)
        )
        commit_dir = f"{self.path}/commit={commit_number:08d}-{kind}{tier or ''}-{label}-{uuid.uuid4().hex[:8]}"
        self._own_folders.setdefault(label, []).append(commit_dir)
        if write:
            write(df, commit_dir)
        else:
            # Zstandard halves the size of hex IDs, which Snappy (the default) does not compress.
            df.write.partitionBy(self.partition_by).parquet(
                commit_dir, compression="zstd"
            )
        metadata = {"schema": df.schema.jsonValue(), "key": list(key)}
        files.publish_text(self.spark, f"{commit_dir}/{_MARKER}", json.dumps(metadata))


def _get_latest_per_key(
    rows: DataFrame, key: Sequence[str], base_commit: int
) -> DataFrame:
    """Keep each key's rows from the latest commit that contains it. Only upserted keys are aggregated."""
    rows = rows.withColumns(
        {"_key": struct(*key), "_number": substring("commit", 1, 8).cast("int")}
    )
    upserted_keys = (
        rows.filter(col("_number") > base_commit)
        .groupBy("_key")
        .agg(F.max("_number").alias("_latest"))
    )
    return join_lookup(rows, upserted_keys, "_key", "left").filter(
        col("_number") == coalesce("_latest", "_number")
    )
