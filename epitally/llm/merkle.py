"""Build a Merkle manifest for a table: one root hash that commits to all rows, plus an inclusion proof per row.

Digests are lowercase hex SHA-256, and each internal node is the digest of its children's concatenated hex digests. Each
group of rows has its own tree, and the group roots are the leaves of a top-level tree.

A tree's leaves are split into aligned partitions, each a subtree hashed by a single task. The upper levels are computed
with a butterfly exchange: in each round, partitions whose indices differ in one digit exchange their current nodes, and
each computes the common parent. The nodes a partition receives form the next step of its proof, so no top-down pass is
needed, and no task reads from more than ``fanout`` partitions at a time.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count, takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epitally.functions.columns import column, parse_expressions, require_columns
from epitally.joins import join_lookup
from epitally.llm.workspace import Workspace, workspace

_RESULT_COLUMNS = ("position", "leaf", "subroot", "root", "proof")
_EMPTY_PROOF_SQL = "CAST(array() AS ARRAY<STRUCT<before: STRING, after: STRING>>)"
_ROUNDS_PER_TABLE = 8


@dataclass(frozen=True)
class MerkleLayout:
    """Configuration for the tree shape and the ``fields`` hashed into each leaf.

    Rows are grouped by ``group`` and ordered by ``key``, nulls first. Every ``fanout`` nodes are hashed into a parent
    until one node remains; leftover nodes at the end of a level also get a parent, even if there is only one.
    ``partition_leaves`` limits how many leaves a task holds at a time and does not affect any digest.
    """

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    key: str = "doc_id"
    group: str = "lang"
    fanout: int = 2
    partition_leaves: int = 2048

    def __post_init__(self) -> None:
        if not 2 <= self.fanout <= self.partition_leaves:
            raise ValueError(
                "the fanout must be at least 2 and at most partition_leaves"
            )

    @property
    def spans(self) -> list[int]:
        """The number of leaves under a full node at each level."""
        return list(
            takewhile(
                lambda span: span < 2**62, (self.fanout**level for level in count())
            )
        )

    @property
    def partition_levels(self) -> int:
        """The height of a partition's subtree."""
        return sum(span <= self.partition_leaves for span in self.spans) - 1


def leaf_digest(values: Sequence[Column]) -> Column:
    """Hash the values, encoding each as ``<byte length>:<value>``, or as ``-`` if it is null."""
    texts = (value.cast("string") for value in values)
    encoded = (
        F.coalesce(
            F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")
        )
        for text in texts
    )
    return F.sha2(F.concat(*encoded), 256)


def compute_root_from_proof(
    leaf: Column | str = "leaf", proof: Column | str = "proof"
) -> Column:
    """Compute the root from a leaf and its proof. It matches the manifest's root only if the row is unchanged."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256),
    )


def siblings(proof: Column | str = "proof") -> Column:
    """Concatenate a proof's sibling digests into one string, bottom-up and left to right."""
    return F.array_join(
        F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""
    )


def build_manifest(
    df: DataFrame, layout: MerkleLayout = MerkleLayout(), keep: Sequence[str] = ()
) -> DataFrame:
    """Return each row's key, group, ``position`` within the group, ``leaf``, ``subroot``, ``root`` and ``proof``.

    A proof has one step per level, through the group's ``subroot`` up to the root. Each step holds the concatenated
    digests of the siblings ``before`` and ``after`` the row's ancestor. In a single-leaf tree, the leaf is the root and
    no step is added.

    Any value may be null, and null hashes differently from the empty string. Texts may have any length, as only their
    digests are shuffled. Rows with equal keys are ordered by leaf, and each duplicate row gets its own leaf. Other
    columns are dropped unless listed in ``keep``, and those should be small. Result columns replace input columns of
    the same name. An empty table produces an empty manifest.
    """
    retained_columns = list(dict.fromkeys([layout.key, layout.group, *keep]))
    require_columns(df, [*layout.fields, *retained_columns], "the table")
    leaves = df.select(
        # Wrap the group in a struct to make joins on it null-safe.
        F.struct(column(layout.group).alias("value")).alias("tree"),
        column(layout.key).alias("key"),
        leaf_digest([column(name) for name in layout.fields]).alias("leaf"),
        F.struct(*(column(name).alias(name) for name in retained_columns)).alias(
            "carried"
        ),
    )
    with workspace(df.sparkSession) as work:
        group_trees = _MerkleForest(work.store(leaves), layout, work)
        subroots = group_trees.summits.filter("part = 0")
        top_tree = _MerkleForest(
            subroots.selectExpr(
                "0 AS tree", "tree AS key", "root AS leaf", "tree AS carried"
            ),
            layout,
            work,
        )
        top_proofs = work.keep(
            top_tree.proofs(top_tree.summits).selectExpr(
                "carried AS tree", "root", "proof AS top_steps"
            )
        )
    partition_proofs = join_lookup(
        group_trees.summits.withColumnRenamed("root", "subroot"),
        top_proofs,
        ["tree"],
        "inner",
    )
    manifest = group_trees.proofs(
        partition_proofs.withColumn("steps", F.concat("steps", "top_steps")).drop(
            "top_steps"
        )
    )
    passthrough = (
        F.col("carried")[name].alias(name)
        for name in retained_columns
        if name.lower() not in _RESULT_COLUMNS
    )
    return manifest.select(*passthrough, *_RESULT_COLUMNS)


def audit_table(
    df: DataFrame, manifest: DataFrame, root: str, layout: MerkleLayout = MerkleLayout()
) -> DataFrame:
    """Verify a table against a manifest, trusting only ``root``, and return a ``status`` per key.

    The status is 'intact' if the key's rows match the proven rows, including duplicate counts, 'missing' if the table
    has no rows for it, 'unproven' if it has no proof that verifies against the root, and 'altered' otherwise. Null is
    treated as a regular key. A row deleted from both inputs gets no status; ``is_manifest_complete`` detects that case.
    """
    require_columns(df, [layout.key, *layout.fields], "the table")
    key = column(layout.key).alias("key")
    table_leaves = df.select(
        key, leaf_digest([column(name) for name in layout.fields]).alias("leaf")
    )
    # Deduplicate so that a repeated proof counts as a single row.
    proven_leaves = (
        manifest.filter(compute_root_from_proof() == root)
        .select(key, "leaf", F.sha2(F.to_json("proof"), 256))
        .distinct()
    )
    status_sql = """CASE WHEN bool_and(n_held = n_proven) THEN 'intact' WHEN sum(n_held) = 0 THEN 'missing'
                     WHEN sum(n_proven) = 0 THEN 'unproven' ELSE 'altered' END AS status"""
    return (
        table_leaves.selectExpr("key", "leaf", "true AS is_held")
        .union(proven_leaves.selectExpr("key", "leaf", "false"))
        .groupBy("key", "leaf")
        .agg(
            *parse_expressions(
                "count_if(is_held) AS n_held", "count_if(NOT is_held) AS n_proven"
            )
        )
        .groupBy("key")
        .agg(F.expr(status_sql))
        .toDF(layout.key, "status")
    )


def is_manifest_complete(
    manifest: DataFrame, root: str, layout: MerkleLayout = MerkleLayout()
) -> bool:
    """Return whether a manifest lists exactly the leaves under a trusted root.

    Inclusion proofs cannot show this, because the remaining proofs still verify after a row is deleted. The trees are
    therefore rebuilt from the leaf digests, without reading any text. An empty manifest is never complete.
    """
    require_columns(manifest, [layout.key, layout.group, "leaf"], "the manifest")
    leaves = manifest.select(
        F.struct(column(layout.group)).alias("tree"),
        column(layout.key).alias("key"),
        "leaf",
    )
    with workspace(manifest.sparkSession) as work:

        def compute_roots(nodes: DataFrame) -> DataFrame:
            stored = work.store(nodes.withColumn("carried", F.lit(0)))
            return _MerkleForest(
                stored, layout, Workspace(work.store, work.store)
            ).summits.filter("part = 0")

        root_row = compute_roots(
            compute_roots(leaves).selectExpr("0 AS tree", "tree AS key", "root AS leaf")
        ).first()
    return root_row is not None and root_row.root == root


class _MerkleForest:
    """One Merkle tree per ``tree`` value, built from rows with a ``key``, a ``leaf`` and a ``carried`` payload.

    ``summits`` has one row per partition, with the proof ``steps`` from its subtree to its tree's ``root``.
    """

    def __init__(
        self, leaves: DataFrame, layout: MerkleLayout, work: Workspace
    ) -> None:
        self._fanout = layout.fanout
        self._levels = layout.partition_levels
        self._spans = f"array({', '.join(f'{span}L' for span in layout.spans)})"
        indexed_leaves, max_leaves = _assign_leaf_positions(leaves, work)
        self._partitions = self._subtrees(indexed_leaves)
        n_rounds = sum(span < max_leaves for span in layout.spans) - self._levels
        self.summits = work.keep(self._butterfly(n_rounds, work))

    def proofs(self, partition_proofs: DataFrame) -> DataFrame:
        """Return each leaf with its partition's columns and a ``proof`` of the steps within and above the partition."""
        node_index = f"int(index DIV {self._spans}[level])"
        sibling_index = f"({node_index} % {self._fanout})"
        step_sql = f"""struct(array_join(slice(nodes, {node_index} - {sibling_index} + 1, {sibling_index}), '') AS before,
                          array_join(slice(nodes, {node_index} + 2, {self._fanout - 1} - {sibling_index}), '') AS after)"""
        members_sql = f"""transform(members, (member, index) -> struct(
            member.position AS position, member.leaf AS leaf, member.carried AS carried,
            slice(transform(tiers, (nodes, level) -> {step_sql}), 1, size(tiers) - 1) AS first_steps))"""
        return (
            self._partitions.join(
                partition_proofs.hint("shuffle_hash"), ["tree", "part"]
            )
            .selectExpr(*partition_proofs.columns, f"inline({members_sql})")
            .withColumn("proof", F.concat("first_steps", "steps"))
        )

    def _subtrees(self, indexed_leaves: DataFrame) -> DataFrame:
        """Return one row per partition, with its ``members`` and its subtree's levels, bottom-up, in ``tiers``."""
        nodes_sql = "element_at(below, -1)"
        parents_sql = f"""transform(sequence(1, size({nodes_sql}), {self._fanout}),
                                first -> sha2(array_join(slice({nodes_sql}, first, {self._fanout}), ''), 256))"""
        tiers_sql = f"""aggregate(array_repeat(0, least(height, {self._levels})), array(members.leaf),
                              (below, _) -> array_append(below, {parents_sql}))"""
        members_sql = "array_sort(collect_list(struct(position, leaf, carried)), (a, b) -> int(a.position - b.position))"
        return (
            indexed_leaves.groupBy(
                "tree", F.expr(f"position DIV {self._fanout**self._levels} AS part")
            )
            .agg(
                *parse_expressions(
                    "max(n_leaves) AS n_leaves", f"{members_sql} AS members"
                )
            )
            .withColumn(
                "height",
                F.expr(f"size(filter({self._spans}, span -> span < n_leaves))"),
            )
            .withColumn("tiers", F.expr(tiers_sql))
        )

    def _butterfly(self, n_rounds: int, work: Workspace) -> DataFrame:
        """Run the butterfly exchange to compute each partition's tree root and proof steps.

        Each tree is padded to a power of the fanout with empty partitions, which relay nodes of incomplete subtrees.
        """
        nodes = self._partitions.selectExpr(
            "tree",
            "part",
            f"(n_leaves - 1) DIV {self._fanout**self._levels} + 1 AS n_parts",
            f"greatest(height - {self._levels}, 0) AS n_rounds",
            "element_at(tiers, -1)[0] AS node",
            f"{_EMPTY_PROOF_SQL} AS steps",
        )
        if n_rounds > 0:
            stored = work.store(nodes)
            partitions = (
                stored.filter("n_rounds > 0")
                .withColumn(
                    "part",
                    F.expr(
                        f"explode(sequence(part, {self._spans}[n_rounds] - 1, n_parts))"
                    ),
                )
                .withColumn("node", F.expr("IF(part < n_parts, node, NULL)"))
            )
            for round_index in range(n_rounds):
                if round_index and round_index % _ROUNDS_PER_TABLE == 0:
                    partitions = work.store(partitions)
                partitions = self._swap(partitions, round_index)
            nodes = partitions.filter("part < n_parts").unionByName(
                stored.filter("n_rounds = 0")
            )
        return nodes.selectExpr("tree", "part", "node AS root", "steps")

    def _swap(self, partitions: DataFrame, round_index: int) -> DataFrame:
        """Exchange nodes among partitions whose indices differ only in this round's digit, and hash their parent."""
        span = self._fanout**round_index
        window_spec = f"PARTITION BY tree, part DIV {span * self._fanout}, part % {span} ORDER BY part"
        frames = {
            "before": "UNBOUNDED PRECEDING AND 1 PRECEDING",
            "after": "1 FOLLOWING AND UNBOUNDED FOLLOWING",
        }
        sibling_exprs = (
            f"array_join(collect_list(node) OVER ({window_spec} ROWS BETWEEN {frame}), '') AS {side}"
            for side, frame in frames.items()
        )
        return partitions.selectExpr("*", *sibling_exprs).selectExpr(
            "* EXCEPT (node, steps, before, after)",
            f"IF({round_index} < n_rounds, sha2(nullif(concat_ws('', before, node, after), ''), 256), node) AS node",
            f"IF({round_index} < n_rounds, array_append(steps, struct(before, after)), steps) AS steps",
        )


def _assign_leaf_positions(leaves: DataFrame, work: Workspace) -> tuple[DataFrame, int]:
    """Return the leaves with their ``position`` and their tree's ``n_leaves``, and the size of the largest tree.

    Sorted range partitions are numbered in parallel, so a tree that holds most of the rows causes no skew. The row
    numbers are materialised so that a task retry cannot change them.
    """
    sort_columns = ["tree", "key", "leaf"]
    numbered = work.keep(
        leaves.repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
        .selectExpr(
            "* EXCEPT (key)",
            "spark_partition_id() AS slice",
            "monotonically_increasing_id() AS number",
        )
    )
    offsets = work.keep(
        numbered.groupBy("tree", "slice")
        .agg(*parse_expressions("count(*) AS size", "max(number) + 1 AS stop"))
        .withColumn(
            "shift", F.expr("sum(size) OVER (PARTITION BY tree ORDER BY slice) - stop")
        )
        .withColumn("n_leaves", F.expr("sum(size) OVER (PARTITION BY tree)"))
    )
    joined = join_lookup(
        numbered, offsets, ["tree", "slice"], "inner", counted_in="size"
    )
    return (
        joined.withColumn("position", F.expr("number + shift")),
        offsets.agg(F.max("n_leaves")).first()[0] or 0,
    )
