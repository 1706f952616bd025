"""Tests for the block-wise Merkle manifest, using trees built node by node as the reference."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    sha256,
    with_clashing_columns,
)
from tests.support import as_dicts, as_tuples, assert_same_rows
from wagelens.llm import merkle_manifest
from wagelens.llm.merkle_manifest import Manifest, compute_root_from_proof, proof_digest
from wagelens.sources.tables import create_local_dataframe


def compute_leaf_hash(row):
    values = (row[name] for name in ("doc_id", "source", "lang", "n_chars", "text"))
    return sha256(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def build_merkle_tree(nodes):
    """Return the Merkle root and each node's inclusion proof, as (left siblings, right siblings) per level."""
    positions, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for proof, position in zip(proofs, positions):
            group_start = position - position % 8
            proof.append(
                (
                    "".join(nodes[group_start:position]),
                    "".join(nodes[position + 1 : group_start + 8]),
                )
            )
        nodes, positions = [
            sha256(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)
        ], [i // 8 for i in positions]
    return nodes[0], proofs


def build_reference_manifest(rows):
    """Return each row with its expected leaf hash, subroot, root and inclusion proof."""

    def sort_key(row):
        return (
            row["lang"] is not None,
            (row["lang"] or "").encode(),
            row["doc_id"] is not None,
            row["doc_id"] or 0,
        )

    sorted_rows = sorted(rows, key=lambda row: (sort_key(row), compute_leaf_hash(row)))
    language_groups = [
        list(group) for _, group in groupby(sorted_rows, lambda row: row["lang"])
    ]
    subtrees = [
        build_merkle_tree([compute_leaf_hash(row) for row in group])
        for group in language_groups
    ]
    root, subroot_proofs = build_merkle_tree([subroot for subroot, _ in subtrees])
    return [
        {
            **row,
            "leaf": compute_leaf_hash(row),
            "subroot": subroot,
            "root": root,
            "proof": proof + subroot_proof,
        }
        for group, (subroot, proofs), subroot_proof in zip(
            language_groups, subtrees, subroot_proofs
        )
        for row, proof in zip(group, proofs)
    ]


def assert_matches_reference_manifest(df):
    columns = ("doc_id", "leaf", "subroot", "root")
    expected = [
        {
            **{name: row[name] for name in columns},
            "digest": sha256(*map("".join, row["proof"])),
            "folded": row["root"],
        }
        for row in build_reference_manifest(as_dicts(df))
    ]
    proofs_df = Manifest.of(
        with_clashing_columns(df).withColumns(dict.fromkeys(["tree", "node"], F.lit(1)))
    ).proofs()
    verification_columns = proof_digest("proof").alias(
        "digest"
    ), compute_root_from_proof("leaf", "proof").alias("folded")
    assert_same_rows(proofs_df.select(*columns, *verification_columns), expected)


def make_corpus(spark, doc_counts):
    rng = random.Random(5)
    languages = [
        language for language, count in doc_counts.items() for _ in range(count)
    ]
    doc_ids = rng.sample(range(-(10**12), 10**12), len(languages))
    return create_local_dataframe(
        spark,
        ((n, f"Text é {n}", lang, "web", 7) for n, lang in zip(doc_ids, languages)),
        DOCUMENTS_SCHEMA,
    )


def test_manifest_matches_reference_at_boundary_tree_sizes(any_spark):
    doc_counts = {
        None: 3,
        "": 1,
        "é": 8,
        "Z": 9,
        "\U0001f600": 64,
        "～": 65,
        "a": 511,
        "b": 512,
        "c": 513,
        "d": 4_700,
    }
    assert_matches_reference_manifest(make_corpus(any_spark, doc_counts))


def test_manifest_matches_reference_with_many_block_tiers_and_languages(
    spark, monkeypatch
):
    monkeypatch.setattr(merkle_manifest, "BLOCK_LEVELS", 1)
    monkeypatch.setattr(merkle_manifest, "BLOCK_NODES", 8)
    assert_matches_reference_manifest(
        make_corpus(spark, {"large": 600, **{f"l{i}": i % 3 + 1 for i in range(70)}})
    )


def test_manifest_includes_nulls_edge_case_texts_and_duplicate_rows(spark):
    rows = [
        (i % 7 or None, text, "en", None, None)
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert_matches_reference_manifest(
        create_local_dataframe(spark, [*rows, *rows[:3], (None,) * 5], DOCUMENTS_SCHEMA)
    )


def test_single_leaf_is_root_and_empty_manifest_has_no_root(spark):
    [row] = as_dicts(Manifest.of(make_documents(spark, ["only"])).proofs())
    assert (row["subroot"], row["root"], row["proof"]) == (row["leaf"], row["leaf"], [])
    empty_manifest = Manifest.of(make_documents(spark, []))
    assert (
        empty_manifest.root(),
        empty_manifest.verify(make_documents(spark, ["new"])).count(),
    ) == (None, 0)


@pytest.mark.parametrize("field", ["text", "lang"])
def test_saved_manifest_detects_changed_missing_and_added_rows(spark, tmp_path, field):
    original_df = make_documents(spark, [f"text {doc_id}" for doc_id in range(30)])
    Manifest.of(original_df.filter("doc_id != 29")).save(str(tmp_path))
    manifest = Manifest.load(spark, str(tmp_path))
    modified_df = original_df.filter("doc_id != 5").withColumn(
        field, F.expr(f"if(doc_id = 3, upper({field}), {field})")
    )
    rows_by_id = collect_by_id(manifest.verify(modified_df))
    assert {doc_id for doc_id, row in rows_by_id.items() if not row["verified"]} == {
        3,
        5,
    }
    assert rows_by_id[5]["folded_root"] is None and rows_by_id[3][
        "folded_root"
    ] not in (None, manifest.root())
    assert as_tuples(manifest.unlisted(modified_df).select("doc_id")) == [(3,), (29,)]
