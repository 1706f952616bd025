"""A Merkle manifest of a dataset: a single root hash and a short inclusion proof for each row.

Rows form one subtree per language, and the subtree roots form a top-level tree. Nodes are stored in
blocks rather than as individual rows. An aligned block of 512 leaves stores each of its three levels
as one string of 64-character digests, so a parent is the hash of a fixed-width substring, and a node's
siblings are the substrings on either side of it. Block roots are the leaves of the next tier of blocks.

Only digests are shuffled, and a language of any size is distributed across blocks. Proofs are 40 times
as large as leaves, so they are extracted from the blocks only after the last shuffle.
"""

import posixpath
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelens.distributed.joins import lookup_join
from wagelens.distributed.lineage import materialize_and_release_shuffles
from wagelens.distributed.ordered import Running, with_running_aggregates
from wagelens.functions.hashing import fingerprint
from wagelens.sources.outputs import VersionedOutput, resolve_input_path

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FAN_OUT = 8
BLOCK_LEVELS = 3
BLOCK_NODES = FAN_OUT**BLOCK_LEVELS

_DIGEST_HEX_LENGTH = 64
_SIBLING_GROUP_HEX_LENGTH = FAN_OUT * _DIGEST_HEX_LENGTH
_BLOCK_KEY = ["tree", "block"]


def leaf_digest() -> Column:
    """Return the SHA-256 of a row's ``FIELDS``, each encoded as ``<byte count>:<value>``, or '-' if null."""
    return F.lower(F.hex(fingerprint(*(F.col(name).cast("string") for name in FIELDS))))


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Compute the root hash from a leaf and the siblings ``before`` and ``after`` it at each level."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256),
    )


def proof_digest(proof: Column | str) -> Column:
    """Return the SHA-256 of all siblings in a proof, concatenated bottom-up and left to right."""
    return F.sha2(
        F.array_join(
            F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""
        ),
        256,
    )


@dataclass(frozen=True)
class Manifest:
    """A Merkle tree stored as ``entries`` (leaf positions) and ``blocks`` (levels and paths to the root)."""

    entries: DataFrame
    blocks: DataFrame

    @classmethod
    def of(cls, documents: DataFrame) -> "Manifest":
        """Build a manifest over all rows, ordered by ``lang`` (nulls first) and ``doc_id``.

        Nodes are hashed in groups of eight, including a final partial group, until one node
        remains. Null and empty fields produce different leaves, and long texts are not truncated.
        Duplicate rows get separate leaves; ties on id are broken by leaf hash, and null ids sort
        first. Other columns are ignored. Empty input produces an empty manifest with no root.
        """
        tree_key = F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree")
        leaves = materialize_and_release_shuffles(
            documents.select(
                F.col("doc_id").cast("bigint"), tree_key, leaf_digest().alias("node")
            )
        )
        entries = materialize_and_release_shuffles(
            _with_node_positions(leaves, ["doc_id", "node"])
        )
        blocks = _build_tree_blocks(entries)
        subroots = blocks.filter("block = 0").selectExpr(
            "tree AS subtree", "'' AS tree", "root AS node"
        )
        top_tree_leaves = materialize_and_release_shuffles(
            _with_node_positions(
                materialize_and_release_shuffles(subroots), ["subtree"]
            )
        )
        subroot_proofs = _with_proofs(
            top_tree_leaves, _build_tree_blocks(top_tree_leaves)
        ).selectExpr("subtree AS tree", "proof", "root")
        joined = lookup_join(
            blocks.withColumnRenamed("root", "subroot"),
            subroot_proofs,
            ["tree"],
            "inner",
        )
        return cls(
            entries,
            materialize_and_release_shuffles(
                joined.withColumn("path", F.concat("path", "proof")).drop("proof")
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "Manifest":
        """Load the latest manifest saved to ``location``."""
        return cls(
            *(
                spark.read.parquet(resolve_input_path(spark, location, table_name))
                for table_name in ("entries", "blocks")
            )
        )

    def save(self, location: str) -> None:
        """Publish both tables atomically."""
        with VersionedOutput(
            self.entries.sparkSession, location
        ).publish() as output_dir:
            self.entries.write.parquet(posixpath.join(output_dir, "entries"))
            self.blocks.write.parquet(posixpath.join(output_dir, "blocks"))

    def root(self) -> str | None:
        """Return the dataset's root hash, or ``None`` if the manifest is empty."""
        return next((root for (root,) in self.blocks.select("root").take(1)), None)

    def proofs(self) -> DataFrame:
        """Return each row's ``doc_id``, ``leaf``, ``subroot``, ``root`` and ``proof`` for ``compute_root_from_proof``."""
        return self._proven(self.entries)

    def verify(self, documents: DataFrame) -> DataFrame:
        """Verify a copy of the dataset, returning ``proofs`` with a recomputed ``folded_root`` and a ``verified`` flag.

        A row is verified if it is unchanged in the copy. Otherwise, ``folded_root`` is computed from the
        copy's smallest leaf hash with the same id, or is null if the id is missing.
        """
        actual_leaves = materialize_and_release_shuffles(
            documents.select(
                F.col("doc_id").cast("bigint").alias("id"), leaf_digest().alias("node")
            )
        )
        distinct_leaves = (
            actual_leaves.selectExpr("node", "node AS intact").distinct().hint("merge")
        )
        fallback_leaves = (
            actual_leaves.groupBy("id")
            .agg(F.min("node").alias("changed"))
            .hint("merge")
        )
        joined_entries = self.entries.join(distinct_leaves, "node", "left").join(
            fallback_leaves, F.expr("doc_id <=> id"), "left"
        )
        recomputed = self._proven(
            joined_entries,
            compute_root_from_proof(F.coalesce("intact", "changed"), "proof").alias(
                "folded_root"
            ),
        )
        return recomputed.withColumn("verified", F.expr("folded_root <=> root"))

    def unlisted(self, documents: DataFrame) -> DataFrame:
        """Return the ``doc_id`` and ``leaf`` of rows that were added or changed in a copy of the dataset."""
        actual_leaves = documents.select("doc_id", leaf_digest().alias("leaf"))
        return actual_leaves.join(
            self.entries.selectExpr("node AS leaf").distinct(), "leaf", "left_anti"
        ).select(actual_leaves.columns)

    def _proven(self, entries: DataFrame, *extra_columns: Column) -> DataFrame:
        entries_with_proofs = _with_proofs(entries, self.blocks)
        return entries_with_proofs.select(
            "doc_id",
            F.col("node").alias("leaf"),
            "subroot",
            "root",
            "proof",
            *extra_columns,
        )


def _with_node_positions(nodes: DataFrame, order_by: list[str]) -> DataFrame:
    """Add each node's zero-based ``position`` in its tree and the tree's ``width``."""
    preceding_count, total_count = (
        Running("sum", F.lit(1), frame) for frame in ("before", "group")
    )
    return with_running_aggregates(
        nodes, ["tree"], order_by, position=preceding_count, width=total_count
    )


def _build_tree_blocks(nodes: DataFrame) -> DataFrame:
    """Build blocks from positioned nodes, each with its levels, its tree's ``root`` and the ``path`` to that root."""
    blocks = materialize_and_release_shuffles(_blocks(nodes))
    top_level_column = f"level{BLOCK_LEVELS}"
    empty_path_sql = (
        "cast(array() AS array<struct<before: string, after: string>>) AS path"
    )
    root_blocks = blocks.filter(f"width <= {BLOCK_NODES}").selectExpr(
        "*", f"{top_level_column} AS root", empty_path_sql
    )
    child_blocks = blocks.filter(f"width > {BLOCK_NODES}")
    if child_blocks.isEmpty():
        return root_blocks
    parent_width_sql = f"(width - 1) DIV {BLOCK_NODES} + 1 AS width"
    next_tier_nodes = child_blocks.selectExpr(
        "tree", "block AS position", parent_width_sql, f"{top_level_column} AS node"
    )
    paths = _with_proofs(
        next_tier_nodes, _build_tree_blocks(next_tier_nodes)
    ).selectExpr("tree", "position AS block", "root", "proof AS path")
    return root_blocks.unionByName(child_blocks.join(paths.hint("merge"), _BLOCK_KEY))


def _blocks(nodes: DataFrame) -> DataFrame:
    """Return one row per aligned block with its levels as strings. Levels above a tree's root repeat the root."""
    leaf_level = F.expr(
        "array_join(sort_array(collect_list((position, node))).node, '') AS level0"
    )
    blocks = nodes.groupBy(
        "tree", F.expr(f"position DIV {BLOCK_NODES} AS block"), "width"
    ).agg(leaf_level)
    for level in range(BLOCK_LEVELS):
        child_column = f"level{level}"
        parents_sql = f"transform(sequence(1, length({child_column}), {_SIBLING_GROUP_HEX_LENGTH}), at -> sha2(substr({child_column}, at, {_SIBLING_GROUP_HEX_LENGTH}), 256))"
        next_level_sql = f"if(width > {FAN_OUT**level}, array_join({parents_sql}, ''), {child_column})"
        blocks = blocks.withColumn(f"level{level + 1}", F.expr(next_level_sql))
    return blocks


def _with_proofs(nodes: DataFrame, blocks: DataFrame) -> DataFrame:
    """Join positioned nodes to their blocks and add a ``proof``: the in-block siblings, then the block's path."""

    def build_step_sql(level: int) -> str:
        offset = (
            f"int(position % {BLOCK_NODES} DIV {FAN_OUT**level} * {_DIGEST_HEX_LENGTH})"
        )
        offset_in_group = f"{offset} % {_SIBLING_GROUP_HEX_LENGTH}"
        # Slice as binary, since substr on a string would first count its characters.
        left_siblings = f"string(substr(binary(level{level}), {offset} - {offset_in_group} + 1, {offset_in_group}))"
        right_siblings = f"string(substr(binary(level{level}), {offset} + {_DIGEST_HEX_LENGTH + 1}, {_SIBLING_GROUP_HEX_LENGTH - _DIGEST_HEX_LENGTH} - {offset_in_group}))"
        return f"({left_siblings} AS before, {right_siblings} AS after)"

    steps_sql = ", ".join(map(build_step_sql, range(BLOCK_LEVELS)))
    height_sql = " + ".join(
        f"int(width > {FAN_OUT**level})" for level in range(BLOCK_LEVELS)
    )
    keyed_nodes = nodes.drop("width").withColumn(
        "block", F.expr(f"position DIV {BLOCK_NODES}")
    )
    proof = F.expr(f"concat(slice(array({steps_sql}), 1, {height_sql}), path)")
    return keyed_nodes.join(blocks.hint("merge"), _BLOCK_KEY).withColumn("proof", proof)
