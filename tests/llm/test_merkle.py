"""Test the Merkle manifest against reference trees built level by level in plain Python."""

import random
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_distributed, assert_same_rows
from tests.llm.made_up import (
    DOCUMENTS_SCHEMA,
    prose,
    read_table_rows,
    with_clashing_columns,
)
from tunemill.llm import jobs
from tunemill.llm.merkle import Manifest, MerkleConfig, build_manifest, verify
from tunemill.llm.veb_layout import VebLayout


def sha256_hex(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def compute_leaf_hash(row):
    doc_id, text, lang, source, n_chars = row
    fields = (doc_id, source, lang, n_chars, text)
    return sha256_hex(
        *(
            "-" if field is None else f"{len(str(field).encode())}:{field}"
            for field in fields
        )
    )


def build_reference_tree(nodes, arity):
    """Return the root hash and each leaf's proof as a list of (left, right) sibling hashes."""
    proofs, positions = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for proof, position in zip(proofs, positions):
            start = position - position % arity
            proof.append(
                (
                    "".join(nodes[start:position]),
                    "".join(nodes[position + 1 : start + arity]),
                )
            )
        nodes = [
            sha256_hex(*nodes[start : start + arity])
            for start in range(0, len(nodes), arity)
        ]
        positions = [position // arity for position in positions]
    return nodes[0], proofs


def brute_force_proofs(rows, arity=8):
    """Map each distinct row to its (doc_id, leaf, subroot, root, proof)."""
    rows_by_lang = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, compute_leaf_hash(row))
    ):
        rows_by_lang[row[2]].append(row)
    langs = sorted(
        rows_by_lang, key=lambda lang: (lang is not None, (lang or "").encode())
    )
    trees = [
        build_reference_tree(
            [compute_leaf_hash(row) for row in rows_by_lang[lang]], arity
        )
        for lang in langs
    ]
    root, subroot_proofs = build_reference_tree(
        [subroot for subroot, _ in trees], arity
    )
    expected = {}
    for lang, (subroot, proofs), subroot_proof in zip(langs, trees, subroot_proofs):
        for row, proof in zip(rows_by_lang[lang], proofs):
            expected.setdefault(
                row,
                (row[0], compute_leaf_hash(row), subroot, root, proof + subroot_proof),
            )
    return expected


def table(spark, rows):
    records = [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, DOCUMENTS_SCHEMA)
    ).repartition(3)


def assert_all_verified(docs, rows, scheme=MerkleConfig()):
    expected = brute_force_proofs(rows, scheme.arity)
    result = verify(docs, build_manifest(docs, scheme=scheme))
    assert_distributed(result)
    assert_same_rows(result, [(*expected[row], expected[row][3], True) for row in rows])


def recursive_order(depth, position, n_levels, arity):
    if n_levels == 1:
        return [(depth, position)]
    n_upper = n_levels // 2
    subtree_roots = range(position * arity**n_upper, (position + 1) * arity**n_upper)
    subtrees = (
        recursive_order(depth + n_upper, root, n_levels - n_upper, arity)
        for root in subtree_roots
    )
    return recursive_order(depth, position, n_upper, arity) + [
        node for subtree in subtrees for node in subtree
    ]


@pytest.mark.parametrize(("arity", "height"), [(2, 0), (2, 3), (2, 6), (3, 4), (8, 4)])
def test_addresses_match_recursive_veb_order(arity, height):
    layout = VebLayout(arity, height, arity**height)
    addresses_by_depth = [
        layout.address(height - depth, np.arange(arity**depth))
        for depth in range(height + 1)
    ]
    addresses = [
        addresses_by_depth[depth][position]
        for depth, position in recursive_order(0, 0, height + 1, arity)
    ]
    assert addresses == list(range(len(addresses)))


@pytest.mark.parametrize(
    "scheme",
    [
        MerkleConfig(),
        MerkleConfig(block_height=1),
        MerkleConfig(arity=2, block_height=4),
    ],
    ids=str,
)
def test_incomplete_trees_match_brute_force_across_block_sizes(spark, scheme):
    rng = random.Random(0)
    sizes = {
        None: 1,
        "": 2,
        "en": 513,
        "Z": 8,
        "é": 9,
        "～": 64,
        "😀": 65,
        "de": 7,
        "fr": 1,
        "es": 73,
    }
    langs = [lang for lang, size in sizes.items() for _ in range(size)]
    rows = [
        (rng.randrange(-(2**62), 2**62), prose(rng, 3), lang, "web", 3)
        for lang in langs
    ]
    assert_all_verified(table(spark, rows), rows, scheme)


def test_audit_flags_only_modified_rows(spark, sample_dir):
    rows = read_table_rows(sample_dir, "documents", *DOCUMENTS_SCHEMA.names)
    docs = jobs.read_corpus_table(spark, sample_dir, "documents")
    modified_docs = docs.withColumn(
        "text", F.expr("if(doc_id % 7 = 0, concat(text, '.'), text)")
    )
    expected = []
    for (doc_id, text, *other_fields), (
        _,
        leaf,
        subroot,
        root,
        proof,
    ) in brute_force_proofs(rows).items():
        node = compute_leaf_hash(
            (doc_id, text + "." * (doc_id % 7 == 0), *other_fields)
        )
        for left, right in proof:
            node = sha256_hex(left, node, right)
        expected.append(
            (
                doc_id,
                leaf,
                subroot,
                root,
                sha256_hex(*map("".join, proof)),
                node,
                doc_id % 7 != 0,
            )
        )
    assert_same_rows(jobs.audit_manifest(docs, modified_docs), expected)


def test_saved_manifest_verifies_corpus_subset(spark, tmp_path):
    rows = [(doc_id, "text", "en", "web", 4) for doc_id in range(100)]
    original_manifest = build_manifest(
        table(spark, rows), tmp_path, MerkleConfig(block_height=2)
    )
    manifest = Manifest.load(spark, tmp_path)
    assert manifest == original_manifest
    rows_to_verify = [
        rows[70],
        (3, "text", "de", "web", 4),
        (4, "text", "en", None, 4),
        (500, "text", "en", "web", 4),
    ]
    result = verify(table(spark, rows_to_verify), manifest).select(
        "doc_id", "leaf", "verified"
    )
    expected = [
        (doc_id, compute_leaf_hash(rows[doc_id]), doc_id == 70) for doc_id in (3, 4, 70)
    ]
    assert_same_rows(result, [*expected, (500, None, False)])


def test_verifies_edge_case_rows(spark, small_keys_are_hot):
    rows = [
        (None,) * 5,
        (None, "", None, "", 0),
        (1, "-", "en", None, None),
        (1, None, "en", None, None),
    ]
    rows += [
        (2, "日本😀 " * 300_000, "en", "web", -1),
        *[(3, "repeated", "en", "web", 8)] * 150,
    ]
    assert_all_verified(
        with_clashing_columns(table(spark, rows)), rows, MerkleConfig(block_height=2)
    )


def test_single_leaf_is_root(spark):
    row = (1, "alone", "en", "web", 5)
    docs = table(spark, [row])
    assert jobs.audit_manifest(docs, docs).collect() == [
        (1, *[compute_leaf_hash(row)] * 3, sha256_hex(), compute_leaf_hash(row), True)
    ]


def test_empty_manifest_has_no_root_and_verifies_no_rows(spark):
    manifest = build_manifest(table(spark, []))
    assert manifest.root is None
    assert verify(table(spark, []), manifest).isEmpty()
    assert verify(table(spark, [(1, "", "en", "", 0)]), manifest).collect() == [
        (1, *[None] * 5, False)
    ]
