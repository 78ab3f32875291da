"""Merkle manifest of a corpus: one root hash that commits to every document, and a short inclusion proof for each.

Each group of documents (by default, each language) has a hash tree whose root is the group's subroot, and a tree over
the subroots gives the overall root. Trees are split into aligned blocks of bounded height, each stored as one row in
van Emde Boas order (:mod:`tunemill.llm.veb_layout`). The roots of one tier of blocks are the leaves of the next, so no
task holds more than one block regardless of group size. Proofs are built top-down: each block passes its child blocks
their path to the root, and a document's full proof is assembled only after the last shuffle.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemill.llm.arrays import to_list_array
from tunemill.llm.veb_layout import VebLayout
from tunemill.operators.ordering import number_rows
from tunemill.operators.skew import HotKeys, salted_join, task_count
from tunemill.scratch import (
    Workspace,
    create_app_scoped_folder,
    materialize,
    write_with_metrics,
)
from tunemill.sources import folders

_HEADER_FILE = "manifest.json"
_BLOCK_SCHEMA = "tree bigint, block bigint, n_blocks bigint, height int, width int, root string, digests binary"
_PROOF_SCHEMA = "array<struct<left: string, right: string>>"
# Cost of processing a row with its proof, relative to a narrow row. Used to size tasks.
_PROOF_COST = 32


@dataclass(frozen=True)
class MerkleConfig:
    """Tree settings: the ``fields`` hashed into each leaf, the grouping column, and the number of children per node.

    ``block_height`` affects only the storage layout, never a digest.
    """

    fields: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text")
    group: str = "lang"
    arity: int = 8
    block_height: int = 4

    def __post_init__(self) -> None:
        if self.arity < 2 or not 1 < self.block_width <= 2**16:
            raise ValueError(
                "A node needs at least two children, and a block from 2 to 65,536 leaves."
            )

    @property
    def block_width(self) -> int:
        """The number of leaves in a full block."""
        return self.arity**self.block_height

    def leaf(self) -> Column:
        """Return a row's SHA-256 digest. Each field is encoded as ``<byte length>:<text>``, or ``-`` if null."""
        texts = (F.col(name).cast("string") for name in self.fields)
        encoded_fields = (
            F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))
            for text in texts
        )
        return F.sha2(F.concat(*encoded_fields), 256)


@dataclass(frozen=True)
class Manifest:
    """A saved manifest. ``root`` is None for an empty corpus; ``n_tiers`` is keyed by forest ('groups' or 'top')."""

    spark: SparkSession
    folder: str
    scheme: MerkleConfig
    root: str | None
    n_tiers: dict[str, int]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Manifest:
        """Load the manifest that :func:`build_manifest` wrote to a folder."""
        header = folders.read_json(spark, folders.join_path(folder, _HEADER_FILE))
        scheme = MerkleConfig(
            **header["scheme"] | {"fields": tuple(header["scheme"]["fields"])}
        )
        return cls(spark, str(folder), scheme, header["root"], header["n_tiers"])

    def entries(self) -> DataFrame:
        """Return each ``doc_id`` with its ``leaf``, its group's ``tree`` index and its ``position`` in that tree."""
        return self.spark.read.parquet(folders.join_path(self.folder, "entries"))

    def with_proofs(self, rows: DataFrame) -> DataFrame:
        """Add ``leaf``, ``subroot`` and ``proof`` to distinct, narrow rows that have a ``tree`` and a ``position``.

        A proof has one step per level up to the root, each holding the ``left`` and ``right`` sibling digests.
        """
        top_tiers, group_tiers = (
            [
                _read_tier(self.spark, folders.join_path(self.folder, forest), tier)
                for tier in range(self.n_tiers[forest])
            ]
            for forest in ("top", "groups")
        )
        root_proof = top_tiers[-1].selectExpr(
            "tree",
            "block",
            "root AS subroot",
            f"CAST(array() AS {_PROOF_SCHEMA}) AS proof",
        )
        subroots = _propagate_proofs(
            top_tiers,
            root_proof,
            group_tiers[-1].selectExpr("0L AS tree", "tree AS position"),
            self.scheme,
        )
        subroot_proofs = subroots.selectExpr(
            "position AS tree", "0L AS block", "leaf AS subroot", "proof"
        )
        return _propagate_proofs(group_tiers, subroot_proofs, rows, self.scheme)


def build_manifest(
    docs: DataFrame, folder: str | None = None, scheme: MerkleConfig = MerkleConfig()
) -> Manifest:
    """Write a manifest of all rows to a new ``folder``, or by default to one that lasts until the application ends.

    Groups are sorted bytewise and leaves by ``doc_id``, nulls first, with ties broken by digest. Every row becomes a
    leaf, including duplicates. Texts are hashed without truncation, null differs from empty, and columns outside the
    scheme are ignored. A single leaf is its own subroot, a single subroot is the root, and an empty table has no root.
    """
    spark = docs.sparkSession
    folder = str(folder or create_app_scoped_folder(spark))
    with Workspace(spark) as workspace:
        group = F.struct(F.col(scheme.group).alias("value")).alias("group")
        leaves = workspace.table(
            docs.select(group, "doc_id", scheme.leaf().alias("leaf"))
        )
        ordered = number_rows(leaves, ["group.value", "doc_id", "leaf"]).rows
        group_ranges = workspace.table(
            ordered.groupBy("group").agg(
                F.min("ix").alias("first"), F.count("*").alias("n_rows")
            )
        )
        trees = number_rows(group_ranges, ["first"])
        hot_groups = HotKeys.from_counts(
            group_ranges.withColumnRenamed("group", "hot_key")
        )
    with_trees = salted_join(
        ordered, trees.rows.withColumnRenamed("ix", "tree"), "group", hot=hot_groups
    )
    entries, _ = write_with_metrics(
        with_trees.selectExpr(
            "doc_id", "leaf", "tree", "ix - first AS position", "n_rows AS n_leaves"
        ),
        folders.join_path(folder, "entries"),
    )

    group_tiers = _write_tiers(
        entries.drop("doc_id"), folders.join_path(folder, "groups"), scheme
    )
    n_trees_expr = f"{trees.sizes.total()}L AS n_leaves"
    subroots = group_tiers[-1].selectExpr(
        "root AS leaf", "0L AS tree", "tree AS position", n_trees_expr
    )
    top_tiers = _write_tiers(subroots, folders.join_path(folder, "top"), scheme)
    root = next((row["root"] for row in top_tiers[-1].select("root").take(1)), None)
    header = {
        "scheme": asdict(scheme),
        "root": root,
        "n_tiers": {"groups": len(group_tiers), "top": len(top_tiers)},
    }
    folders.write_json(spark, folder, _HEADER_FILE, header)
    return Manifest.load(spark, folder)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root hash from a leaf and its proof."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256),
    )


def verify(docs: DataFrame, manifest: Manifest) -> DataFrame:
    """Verify each row of ``docs``, which may be any subset of a corpus or of an untrusted copy, against a manifest.

    Returns ``doc_id``; the recorded ``leaf``, ``subroot``, ``root`` and ``proof``; the ``folded_root`` recomputed from
    the row's current content; and ``verified``, whether the two roots match. A row is matched to the first entry with
    the same digest, or else the first with the same id (null-safe). Unmatched rows are not verified and get only the
    ``root``. Duplicate rows give duplicate results, other columns are ignored, and empty input gives no rows.
    """
    id_key = F.struct("doc_id").alias("id")
    row_id = F.monotonically_increasing_id().alias("serial")
    first_position = F.min(F.struct("tree", "position"))
    with Workspace(docs.sparkSession) as workspace:
        hashed_docs, n_rows = workspace.counted(
            docs.select(id_key, manifest.scheme.leaf().alias("digest"), row_id)
        )
        with_positions = hashed_docs
        for key, key_name in ((F.col("leaf"), "digest"), (id_key, "id")):
            positions = (
                manifest.entries()
                .groupBy(key.alias(key_name))
                .agg(first_position.alias(f"by_{key_name}"))
            )
            with_positions = salted_join(
                with_positions,
                positions,
                key_name,
                "left",
                HotKeys.of(hashed_docs, key_name, n_rows),
            )
        resolved = with_positions.withColumn("place", F.coalesce("by_digest", "by_id"))
        with_positions = workspace.keep(
            workspace.table(resolved.select("id.doc_id", "digest", "serial", "place.*"))
        )

    with_proofs = manifest.with_proofs(with_positions.filter("tree IS NOT NULL"))
    root_columns = {
        "root": F.lit(manifest.root).cast("string"),
        "folded_root": compute_root_from_proof(F.col("digest"), F.col("proof")),
    }
    return (
        with_proofs.unionByName(
            with_positions.filter("tree IS NULL"), allowMissingColumns=True
        )
        .withColumns(root_columns)
        .select("doc_id", "leaf", "subroot", "root", "proof", "folded_root")
        .withColumn(
            "verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))
        )
    )


def _read_tier(spark: SparkSession, forest_path: str, tier: int) -> DataFrame:
    return spark.read.schema(_BLOCK_SCHEMA).parquet(
        folders.join_path(forest_path, f"tier={tier}")
    )


def _write_tiers(
    leaves: DataFrame, forest_path: str, scheme: MerkleConfig
) -> list[DataFrame]:
    """Write tiers of blocks bottom-up to the roots, from rows of ``leaf``, ``tree``, ``position`` and ``n_leaves``."""

    def build_block(rows: pa.Table) -> pa.Table:
        first_row = rows.slice(0, 1)
        n_leaves = first_row["n_leaves"][0].as_py()
        height = next(
            h
            for h in count()
            if h == scheme.block_height or scheme.arity**h >= n_leaves
        )
        digests = VebLayout(scheme.arity, height, len(rows)).build(
            rows.sort_by("position")["leaf"].combine_chunks()
        )
        return pa.table(
            {
                "tree": first_row["tree"],
                "block": first_row["block"],
                "n_blocks": [-(-n_leaves // scheme.block_width)],
                "height": pa.array([height], pa.int32()),
                "width": pa.array([len(rows)], pa.int32()),
                "root": [digests[:32].hex()],
                "digests": [digests],
            }
        )

    tiers: list[DataFrame] = []
    while True:
        by_block = leaves.withColumn(
            "block", F.expr(f"position div {scheme.block_width}")
        ).groupBy("tree", "block")
        path = folders.join_path(forest_path, f"tier={len(tiers)}")
        blocks, metrics = write_with_metrics(
            by_block.applyInArrow(build_block, _BLOCK_SCHEMA),
            path,
            most_blocks=F.max("n_blocks"),
        )
        tiers.append(blocks)
        if metrics["most_blocks"] in (None, 1):
            return tiers
        leaves = blocks.selectExpr(
            "root AS leaf", "tree", "block AS position", "n_blocks AS n_leaves"
        )


def _propagate_proofs(
    tiers: list[DataFrame],
    parent_proofs: DataFrame,
    rows: DataFrame,
    scheme: MerkleConfig,
) -> DataFrame:
    """Propagate ``subroot`` and ``proof`` from ``parent_proofs`` down to ``rows``, using only their ancestor blocks."""
    requests_by_tier = [rows]
    for _ in tiers[1:]:
        requests_by_tier.append(
            requests_by_tier[-1]
            .selectExpr("tree", f"position div {scheme.block_width} AS position")
            .distinct()
        )
    for blocks, requests in zip(reversed(tiers), reversed(requests_by_tier)):
        with_proofs = _attach_proof_paths(
            requests, blocks.join(parent_proofs, ["tree", "block"]), scheme
        )
        parent_proofs = with_proofs.withColumnRenamed("position", "block")
    return with_proofs


def _attach_proof_paths(
    rows: DataFrame, blocks: DataFrame, scheme: MerkleConfig
) -> DataFrame:
    """Add each row's proof: its path within its block, followed by that block's own ``proof``.

    A block with more requests than leaves, e.g. from a heavily duplicated row, is salted across several tasks.
    """
    columns = rows.columns

    def build_proofs(request_table: pa.Table, block_table: pa.Table) -> pa.Table:
        block = block_table.drop_columns("proof").to_pylist()[0]
        layout = VebLayout(scheme.arity, block["height"], block["width"])
        n_rows = len(request_table)
        leaves, steps = layout.paths(
            block["digests"], request_table["position"].to_numpy() % scheme.block_width
        )
        parent_steps = block_table["proof"][0].values.cast(steps.type)
        local_indices = np.arange(len(steps)).reshape(n_rows, layout.height)
        step_indices = np.hstack(
            [
                local_indices,
                np.tile(len(steps) + np.arange(len(parent_steps)), (n_rows, 1)),
            ]
        )
        offsets = np.arange(n_rows + 1) * step_indices.shape[1]
        proofs = to_list_array(
            offsets, pa.concat_arrays([steps, parent_steps]).take(step_indices.ravel())
        )
        proof_columns = {
            "leaf": leaves,
            "subroot": pa.repeat(block["subroot"], n_rows),
            "proof": proofs,
        }
        return pa.table({name: request_table[name] for name in columns} | proof_columns)

    keyed_rows = rows.withColumn(
        "address", F.expr(f"struct(tree, position div {scheme.block_width} AS block)")
    )
    request_counts = materialize(
        keyed_rows.groupBy("address").agg(F.count("*").alias("n_rows"))
    )
    hot_blocks = HotKeys.from_counts(
        request_counts.withColumnRenamed("address", "hot_key")
    )
    n_salts = F.ceil(F.col("n_rows") / scheme.block_width)
    salted_requests = salted_join(
        keyed_rows, request_counts, "address", hot=hot_blocks
    ).select("address", F.pmod(F.xxhash64(*columns), n_salts).alias("piece"), *columns)
    replicated_blocks = (
        blocks.withColumn("address", F.struct("tree", "block"))
        .join(request_counts, "address")
        .withColumn("piece", F.explode(F.sequence(F.lit(0), n_salts - 1)))
    )
    n_tasks = task_count(rows.sparkSession, _PROOF_COST * hot_blocks.n_rows)
    keys = ["address", "piece"]
    grouped_requests, grouped_blocks = (
        df.repartition(n_tasks, *keys).groupBy(*keys)
        for df in (salted_requests, replicated_blocks)
    )
    schema = ", ".join(f"`{name}` {data_type}" for name, data_type in rows.dtypes)
    return grouped_requests.cogroup(grouped_blocks).applyInArrow(
        build_proofs, f"{schema}, leaf string, subroot string, proof {_PROOF_SCHEMA}"
    )
