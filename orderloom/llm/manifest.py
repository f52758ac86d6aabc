"""A Merkle manifest of a dataset: one root digest, a proof per row, and a version per changed row.

Each section of the dataset, such as a language, has a hash tree over its rows, and a top-level tree
over these subroots gives the root. Trees of any size are split into aligned blocks of a few levels.
Each block is built by a single task, and the block roots are the leaves of the next tier.

In the top-down pass, each block receives only the proof of its own root. Its task uses that proof
to build a partial Merkle tree, in which a changed leaf is updated by path copying through the block
and the upper levels. This avoids concentrating versions in the few tasks of the upper tiers, and
row proofs are never shuffled. A version with many changed leaves is instead rebuilt tier by tier,
recomputing only the blocks that contain a change.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.columns import (
    ColumnOrName,
    all_not_null,
    integer_divide,
    sum_or_zero,
)
from orderloom.llm.hash_tree import Node, Proof, grow, tree_height, path_from_proof
from orderloom.llm.runtime import map_groups
from orderloom.operators.ordered import add_row_numbers
from orderloom.sources.workspace import materialize, materialize_with_metrics

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

BLOCK_KEYS = ["tree", "block"]
PROOF_SCHEMA = "array<struct<left string, right string>>"
PROOF_TYPE = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
ENTRIES_SCHEMA = f"""doc_id long, position long, leaf string, subroot string, root string, proof {PROOF_SCHEMA},
    copied array<string>, version_root string"""


@dataclass(frozen=True)
class ManifestLayout:
    """The fields hashed into a leaf, the string column naming its section, and the tree shape.

    `block_levels` sets how many tree levels one task builds, and does not affect any digest.
    """

    fields: Sequence[str] = FIELDS
    section: str = "lang"
    arity: int = 8
    block_levels: int = 4

    def __post_init__(self):
        if self.arity < 2 or self.block_levels < 1 or not self.fields:
            raise ValueError(
                "need some fields, an arity of at least 2, and at least one level"
            )

    @property
    def block_nodes(self) -> int:
        """The number of nodes at the bottom level of a full block."""
        return self.arity**self.block_levels

    def leaf(self) -> Column:
        """Return a row's hex SHA-256, encoding each field as '<bytes>:<value>', or '-' if null."""
        values = [F.col(name).cast("string") for name in self.fields]
        length_prefixed = [
            F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
            for value in values
        ]
        return F.sha2(
            F.concat(*[F.coalesce(field, F.lit("-")) for field in length_prefixed]), 256
        )


@dataclass(frozen=True)
class Manifest:
    """The materialized `tiers` of nodes, leaves first, and the `root` (None for empty input)."""

    layout: ManifestLayout
    tiers: list[DataFrame]
    root: str | None

    def entries(self, revised: DataFrame | None = None) -> DataFrame:
        """Return each row's section `position`, `leaf`, `subroot`, `root`, `proof` and version.

        `revised` holds the current documents. Each one that differs from the manifest produces its
        own version, in which only that leaf has changed. `copied` lists the version's new nodes
        from the leaf up to `version_root`; all other nodes are shared, and `proof` lists the
        siblings along the path. An unchanged row has no copied nodes and keeps the root.

        Revisions with a null or unknown id are ignored. For a duplicate id, the revision with the
        smallest digest applies to each of its leaves.
        """
        leaves, *upper_tiers = self.tiers
        block_proofs = None
        for tier in reversed(upper_tiers):
            schema = f"tree string, position long, proof {PROOF_SCHEMA}"
            block_proofs = _map_blocks(
                _with_proofs(tier, block_proofs), _propagate_proofs, schema, self.layout
            )
        block_proofs = materialize(block_proofs)
        if revised is None:
            leaves = leaves.withColumn("revision", F.lit(None).cast("string"))
        else:
            leaves = leaves.join(self._revisions(revised), "doc_id", "left")
        return _map_blocks(
            _with_proofs(leaves, block_proofs),
            _build_entries,
            ENTRIES_SCHEMA,
            self.layout,
        )

    def amended(self, revised: DataFrame) -> Self:
        """Return a new manifest with all the revisions that `entries` applies individually.

        Only the changed leaves and their block roots are materialized. All other nodes are read
        from this manifest, which is not modified. Leaves keep their positions, so the new root
        matches a full rebuild as long as the revised ids are unique and stay in their sections.
        """
        changes, tiers = self._revisions(revised), []
        for tier in self.tiers:
            joined = _with_block(
                tier.join(changes, changes.columns[:-1], "left"), self.layout
            )
            updated = joined.withColumn("digest", F.coalesce("revision", "digest"))
            tiers.append(updated.select(tier.columns))
            changed_block_keys = materialize(
                joined.filter(all_not_null("revision")).select(BLOCK_KEYS).distinct()
            )
            blocks = joined.join(changed_block_keys, BLOCK_KEYS, "left_semi")
            schema = "below string, first long, revision string"
            changes = materialize(
                _map_blocks(blocks, _recompute_block_root, schema, self.layout)
            )
        (root,) = changes.select("revision").first() or [self.root]
        return Manifest(self.layout, tiers, root)

    def audit(self, docs: DataFrame) -> DataFrame:
        """Return (doc_id, finding, lost, gained) for each id where `docs` and the manifest differ.

        `lost` counts the rows found only in the manifest, and `gained` those found only in `docs`.
        `finding` is 'missing' or 'added' respectively, or 'changed' if both counts are non-zero.
        Duplicate rows count separately, and null ids form one group. An exact copy returns no rows.
        """
        balance, lost, gained = map(F.col, ("balance", "lost", "gained"))
        finding = (
            F.when(lost == 0, "added").when(gained == 0, "missing").otherwise("changed")
        )
        return (
            self._digests(docs)
            .withColumn("balance", F.lit(1))
            .union(self.tiers[0].select("doc_id", "digest", F.lit(-1)))
            .groupBy("doc_id", "digest")
            .agg(F.sum(balance).alias("balance"))
            .filter(balance != 0)
            .groupBy("doc_id")
            .agg(
                sum_or_zero(-balance, balance < 0).alias("lost"),
                sum_or_zero(balance, balance > 0).alias("gained"),
            )
            .select("doc_id", finding.alias("finding"), lost, gained)
        )

    def _digests(self, docs: DataFrame) -> DataFrame:
        return docs.select(
            F.col("doc_id").cast("long"), self.layout.leaf().alias("digest")
        )

    def _revisions(self, revised: DataFrame) -> DataFrame:
        current_digests = materialize(self._digests(revised))
        changes = current_digests.join(self.tiers[0], ["doc_id", "digest"], "left_anti")
        return materialize(
            changes.groupBy("doc_id").agg(F.min("digest").alias("revision"))
        )


def build_manifest(
    docs: DataFrame, layout: ManifestLayout = ManifestLayout()
) -> Manifest:
    """Hash all rows into a manifest. Texts are read once, in full, and only digests are shuffled.

    Leaves are sorted by `doc_id` within a section, and sections by name in byte order, both with
    nulls first. Every row is a leaf, even with a null id; duplicate ids are ordered by digest.
    Null and empty texts hash differently. Columns not in the layout are ignored.
    """
    tree = F.coalesce(
        F.concat(F.lit("="), F.col(layout.section).cast("string")), F.lit("")
    )
    leaves = docs.select(
        tree.alias("tree"),
        F.col("doc_id").cast("long"),
        layout.leaf().alias("digest"),
        # Tiebreaker that spreads duplicates over tasks to avoid skew; it affects no digest.
        F.monotonically_increasing_id().alias("copy"),
    )
    return build_manifest_from_leaves(
        materialize(leaves), ["doc_id", "digest", "copy"], layout
    )


def build_manifest_from_leaves(
    leaves: DataFrame, order: Sequence[str], layout: ManifestLayout
) -> Manifest:
    """Build a manifest from stored (tree, doc_id, digest) rows, sorting each tree by `order`."""
    numbered = add_row_numbers(leaves, ["tree"], order, few_groups=True)
    leaf_nodes = numbered.select("tree", "doc_id", "digest", "position", "group_size")
    lower_tiers, subroots = _build_tiers(leaf_nodes, layout)
    sections = add_row_numbers(subroots.drop("position", "size"), [], ["tree"])
    upper_tiers, roots = _build_tiers(sections.withColumn("tree", F.lit("")), layout)
    (root,) = roots.select("digest").first() or [None]
    return Manifest(layout, lower_tiers + upper_tiers, root)


def compute_root_from_proof(leaf: ColumnOrName, proof: ColumnOrName) -> Column:
    """Compute the root from a leaf and its proof, so a row can be verified without the manifest."""

    def hash_parent(node: Column, step: Column) -> Column:
        return F.sha2(F.concat(step["left"], node, step["right"]), 256)

    return F.aggregate(proof, leaf, hash_parent)


def _build_tiers(
    numbered: DataFrame, layout: ManifestLayout
) -> tuple[list[DataFrame], DataFrame]:
    """Build trees bottom-up from their numbered leaves, and return the tiers and the roots."""
    zero_indexed = numbered.withColumn("position", F.col("position") - 1)
    nodes, metrics = materialize_with_metrics(
        zero_indexed.withColumnRenamed("group_size", "size"), largest=F.max("size")
    )
    schema = (
        "tree string, position long, size long, digest string, below string, first long"
    )
    tiers = []
    for _ in range(max(1, tree_height(metrics["largest"] or 0, layout.block_nodes))):
        tiers.append(nodes)
        nodes = materialize(_map_blocks(nodes, _block_root, schema, layout))
    return tiers, nodes


def _map_blocks(
    nodes: DataFrame,
    work: Callable[[pa.Table, ManifestLayout], pa.Table],
    schema: str,
    layout: ManifestLayout,
) -> DataFrame:
    return map_groups(
        _with_block(nodes, layout),
        BLOCK_KEYS,
        partial(_apply_sorted, work, layout),
        schema,
    )


def _with_block(nodes: DataFrame, layout: ManifestLayout) -> DataFrame:
    return nodes.withColumn("block", integer_divide("position", layout.block_nodes))


def _apply_sorted(work: Callable, layout: ManifestLayout, block: pa.Table) -> pa.Table:
    return work(block.sort_by("position"), layout)


def _with_proofs(nodes: DataFrame, block_proofs: DataFrame | None) -> DataFrame:
    """Attach the `proof` of each block's root to the block's first node."""
    if block_proofs is None:
        return nodes.withColumn("proof", F.array().cast(PROOF_SCHEMA))
    return nodes.join(block_proofs, ["tree", "position"], "left")


def _levels(block: pa.Table, layout: ManifestLayout) -> int:
    return min(tree_height(block["size"][0].as_py(), layout.arity), layout.block_levels)


def _build_subtree(block: pa.Table, layout: ManifestLayout) -> Node:
    return grow(block["digest"].to_pylist(), layout.arity, _levels(block, layout))


def _get_block_proof(block: pa.Table) -> Proof:
    return [(step["left"], step["right"]) for step in block["proof"][0].as_py()]


def _block_root(block: pa.Table, layout: ManifestLayout) -> pa.Table:
    """Return a block's root as a next-tier node, with its tree (`below`) and offset (`first`)."""
    tree, offset, size = (
        block[name][0].as_py() for name in ("tree", "position", "size")
    )
    span = layout.block_nodes
    digest = _build_subtree(block, layout).digest
    node = {
        "tree": tree,
        "position": offset // span,
        "size": -(-size // span),
        "digest": digest,
    }
    return pa.Table.from_pylist([node | {"below": tree, "first": offset}])


def _recompute_block_root(block: pa.Table, layout: ManifestLayout) -> pa.Table:
    """Return a block's new root after applying each non-null `revision` by path copying."""
    subtree = _build_subtree(block, layout)
    spans = [layout.arity**level for level in reversed(range(_levels(block, layout)))]
    for index, revision in enumerate(block["revision"].to_pylist()):
        if revision is not None:
            subtree = subtree.with_leaf(
                [index // span % layout.arity for span in spans], revision
            )
    join_keys = {"below": block["tree"][:1], "first": block["position"][:1]}
    return pa.table(join_keys | {"revision": [subtree.digest]})


def _propagate_proofs(block: pa.Table, layout: ManifestLayout) -> pa.Table:
    proofs = pa.array(
        _build_subtree(block, layout).proofs(_get_block_proof(block)), PROOF_TYPE
    )
    return pa.table(
        {"tree": block["below"], "position": block["first"], "proof": proofs}
    )


def _build_entries(block: pa.Table, layout: ManifestLayout) -> pa.Table:
    subtree = _build_subtree(block, layout)
    block_proof = _get_block_proof(block)
    partial_tree = subtree.grafted(block_proof)
    proofs = list(subtree.proofs(block_proof))
    subroot = partial_tree.lineage(path_from_proof(proofs[0]))[
        tree_height(block["size"][0].as_py(), layout.arity)
    ]

    def copy_path(proof: Proof, revision: str | None) -> list[str]:
        if revision is None:
            return []
        path = path_from_proof(proof)
        return partial_tree.with_leaf(path, revision).lineage(path)

    copied = list(map(copy_path, proofs, block["revision"].to_pylist()))
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "position": block["position"],
            "leaf": block["digest"],
            "subroot": pa.repeat(subroot, len(block)),
            "root": pa.repeat(partial_tree.digest, len(block)),
            "proof": pa.array(proofs, PROOF_TYPE),
            "copied": pa.array(copied, pa.list_(pa.string())),
            "version_root": [
                nodes[-1] if nodes else partial_tree.digest for nodes in copied
            ],
        }
    )
