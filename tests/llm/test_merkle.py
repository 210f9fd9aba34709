"""Test Merkle manifests against reference trees built level by level in pure Python."""

from hashlib import sha256
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from epitally import joins
from epitally.llm.merkle import (
    MerkleLayout,
    audit_table,
    build_manifest,
    compute_root_from_proof,
    is_manifest_complete,
    siblings,
)
from tests.llm.corpus import prose, with_columns
from tests.support import rows, table

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_hash(doc: tuple) -> str:
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in doc
        )
    )


def reference_tree(
    nodes: list[str], fanout: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the root hash and each leaf's proof, given as its left and right siblings at every level."""
    positions = list(range(len(nodes)))
    proofs = [[] for _ in nodes]
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fanout] for start in range(0, len(nodes), fanout)
        ]
        for leaf, position in enumerate(positions):
            positions[leaf], offset = divmod(position, fanout)
            proofs[leaf].append(
                (
                    "".join(groups[positions[leaf]][:offset]),
                    "".join(groups[positions[leaf]][offset + 1 :]),
                )
            )
        nodes = [digest(*group) for group in groups]
    return nodes[0], proofs


def reference_manifest(docs: list[tuple], fanout: int = 2) -> dict[tuple, tuple]:
    """Map each (language, position) to its document ID, leaf hash, subroot, root and proof."""

    def sort_key(doc: tuple) -> tuple:
        return (
            doc[2] is not None,
            (doc[2] or "").encode(),
            doc[0] is not None,
            doc[0],
            leaf_hash(doc),
        )

    groups = [
        list(group)
        for _, group in groupby(sorted(docs, key=sort_key), lambda doc: doc[2])
    ]
    subtrees = [
        reference_tree([leaf_hash(doc) for doc in group], fanout) for group in groups
    ]
    root, subroot_proofs = reference_tree([subroot for subroot, _ in subtrees], fanout)
    return {
        (doc[2], position): (
            doc[0],
            leaf_hash(doc),
            subroot,
            root,
            proofs[position] + subroot_proof,
        )
        for group, (subroot, proofs), subroot_proof in zip(
            groups, subtrees, subroot_proofs, strict=True
        )
        for position, doc in enumerate(group)
    }


def make_corpus(sizes: dict[str | None, int]) -> list[tuple]:
    rng = Random(len(sizes))
    langs = [lang for lang, size in sizes.items() for _ in range(size)]
    ids = rng.sample(range(-50, 10 * len(langs)), len(langs))
    return [
        (doc_id, "web", lang, 7, prose(rng, 3))
        for doc_id, lang in zip(ids, langs, strict=True)
    ]


def assert_matches_reference(spark, docs: list[tuple], layout: MerkleLayout) -> None:
    manifest = build_manifest(table(spark, SCHEMA, docs).repartition(3), layout)
    actual = manifest.withColumns(
        {"folded": compute_root_from_proof(), "siblings": siblings()}
    ).collect()
    assert len(actual) == len(docs)
    assert all(
        row.folded == row.root and row.siblings == "".join(map("".join, row.proof))
        for row in actual
    )
    assert reference_manifest(docs, layout.fanout) == {
        (row.lang, row.position): (
            row.doc_id,
            row.leaf,
            row.subroot,
            row.root,
            list(map(tuple, row.proof)),
        )
        for row in actual
    }


@pytest.mark.parametrize(("fanout", "partition_leaves"), [(2, 2), (2, 2048), (3, 10)])
def test_proofs_match_reference_across_tree_shapes(spark, fanout, partition_leaves):
    sizes = {None: 5, "": 1, "é": 33, "\U0001f600": 64, "～": 82, "en": 1030} | {
        f"l{n}": n for n in range(1, 13)
    }
    assert_matches_reference(
        spark,
        make_corpus(sizes),
        MerkleLayout(fanout=fanout, partition_leaves=partition_leaves),
    )


def test_handles_nulls_ties_duplicates_and_long_texts_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    edge_cases = [
        (None,) * 5,
        (1, None, "en", None, ""),
        (1, None, "en", None, None),
        (2, "-", "en", -1, "ß" * 1_000_000),
    ]
    assert_matches_reference(
        spark,
        edge_cases + [(3, "web", "en", 1, "a")] * 300,
        MerkleLayout(partition_leaves=64),
    )


def test_single_row_root_equals_leaf_hash(spark):
    (doc,) = make_corpus({"en": 1})
    (row,) = build_manifest(table(spark, SCHEMA, [doc])).collect()
    assert (row.leaf, row.subroot, row.root, row.proof) == (leaf_hash(doc),) * 3 + ([],)


def test_keeps_requested_columns_and_handles_empty_input(spark):
    docs = with_columns(
        table(spark, SCHEMA, make_corpus({"en": 3})),
        "leaf",
        "tree",
        "carried",
        "a.b",
        "part",
    )
    manifest = build_manifest(docs, keep=["leaf", "tree", "a.b"])
    assert manifest.columns == [
        "doc_id",
        "lang",
        "tree",
        "a.b",
        "position",
        "leaf",
        "subroot",
        "root",
        "proof",
    ]
    assert rows(manifest, "tree", "`a.b`", "position") == [
        ("tree", "a.b", n) for n in range(3)
    ]
    assert build_manifest(docs.limit(0)).count() == 0


def test_audit_detects_tampering_using_only_trusted_root(spark):
    docs = [(doc_id, "web", "en", 1, "x") for doc_id in range(6)]
    manifest = build_manifest(table(spark, SCHEMA, docs))
    root = manifest.first().root
    # Simulate tampering with both the table and the manifest: modify row 4 and duplicate row 5.
    forged_doc = (4, "web", "en", 1, "y")
    manifest = manifest.withColumn(
        "leaf", F.expr(f"IF(doc_id = 4, '{leaf_hash(forged_doc)}', leaf)")
    )
    tampered_docs = [
        docs[0],
        (1, "web", "en", 2, "x"),
        docs[3],
        docs[3],
        forged_doc,
        docs[5],
        docs[5],
        (9, "web", "en", 1, "x"),
    ]
    statuses = dict(
        rows(
            audit_table(
                table(spark, SCHEMA, tampered_docs),
                manifest.union(manifest.filter("doc_id = 5")),
                root,
            )
        )
    )
    assert statuses == {
        0: "intact",
        2: "missing",
        4: "unproven",
        9: "unproven",
    } | dict.fromkeys([1, 3, 5], "altered")


def test_rejects_fanout_of_one():
    with pytest.raises(ValueError, match="fanout"):
        MerkleLayout(fanout=1)


def test_detects_row_deleted_from_both_table_and_manifest(spark, out):
    layout = MerkleLayout(fields=("doc_id", "lang"), partition_leaves=4)
    docs = table(
        spark,
        "doc_id long, lang string",
        [(n, "en" if n % 4 else None) for n in range(9)],
    )
    manifest = out.write_parquet("manifest", build_manifest(docs, layout))
    root = manifest.first().root
    incomplete = manifest.filter("doc_id != 5")
    assert set(
        rows(
            audit_table(docs.filter("doc_id != 5"), incomplete, root, layout), "status"
        )
    ) == {("intact",)}
    assert [
        is_manifest_complete(df, root, layout)
        for df in (manifest, incomplete, incomplete.limit(0))
    ] == [True, False, False]
