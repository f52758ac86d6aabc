"""Test manifests against a pure-Python Merkle tree, and structural sharing between versions."""

import random
from hashlib import sha256
from itertools import batched

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from orderloom.llm.hash_tree import grow, path_from_proof
from orderloom.llm.manifest import (
    FIELDS,
    ManifestLayout,
    build_manifest,
    compute_root_from_proof,
)
from orderloom.llm.manifest_files import LEAVES_DIR, open_manifest, publish_manifest
from orderloom.llm.queries import audited_documents, manifest_entries
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, create_df_with_conflicts

SCHEMA = dict(
    zip(FIELDS, (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()))
)


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: dict) -> str:
    values = [row[name] for name in FIELDS]
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def fold(leaf: str, proof: list[tuple[str, str]]) -> str:
    for left, right in proof:
        leaf = digest(left, leaf, right)
    return leaf


def build_merkle_tree(nodes: list[str], arity: int) -> tuple[str, list[list]]:
    """Return the Merkle root and each leaf's inclusion proof (sibling hashes per level)."""
    proofs, span = [[] for _ in nodes], 1
    while len(nodes) > 1:
        groups = list(batched(nodes, arity))
        for leaf_index, proof in enumerate(proofs):
            group_index, position = divmod(leaf_index // span, arity)
            proof.append(
                (
                    "".join(groups[group_index][:position]),
                    "".join(groups[group_index][position + 1 :]),
                )
            )
        nodes, span = [digest(*group) for group in groups], span * arity
    return nodes[0], proofs


def expected_manifest(rows: list[dict], arity: int = 8) -> list[tuple]:
    """Return the expected (row, subroot, root, proof) for each row."""
    rows_by_lang = {}
    for row in sorted(
        rows, key=lambda r: (r["doc_id"] is not None, r["doc_id"], leaf_of(r))
    ):
        lang_key = b"" if row["lang"] is None else b"." + row["lang"].encode()
        rows_by_lang.setdefault(lang_key, []).append(row)
    groups = [rows_by_lang[lang_key] for lang_key in sorted(rows_by_lang)]
    subtrees = [build_merkle_tree(list(map(leaf_of, group)), arity) for group in groups]
    root, subroot_proofs = build_merkle_tree(
        [subroot for subroot, _ in subtrees], arity
    )
    return [
        (row, subroot, root, leaf_proof + subroot_proof)
        for group, (subroot, leaf_proofs), subroot_proof in zip(
            groups, subtrees, subroot_proofs
        )
        for row, leaf_proof in zip(group, leaf_proofs)
    ]


def as_dicts(rows: list[tuple]) -> list[dict]:
    return [dict(zip(FIELDS, row)) for row in rows]


def test_leaf_update_copies_one_path_and_shares_other_nodes():
    leaves = [digest(str(n)) for n in range(20)]
    tree = grow(leaves, 3, 3)
    path = path_from_proof(list(tree.proofs([]))[13])
    updated_tree = tree.with_leaf(path, digest("new"))
    assert updated_tree == grow([*leaves[:13], digest("new"), *leaves[14:]], 3, 3)
    assert tree == grow(leaves, 3, 3)
    for child_index in path:
        is_shared = [
            old is new
            for old, new in zip(tree.children, updated_tree.children, strict=True)
        ]
        assert is_shared == [i != child_index for i in range(len(is_shared))]
        tree, updated_tree = (
            tree.children[child_index],
            updated_tree.children[child_index],
        )


@pytest.mark.parametrize(
    "layout", [ManifestLayout(), ManifestLayout(arity=3, block_levels=2)]
)
def test_digests_proofs_and_versions_match_reference(spark, spread, layout):
    lang_counts = {
        "en": 200,
        None: 9,
        "": 1,
        "de": 10,
        "é": 64,
        "Z": 65,
        "🙂": 81,
        "￿": 82,
    }
    lang_counts |= {f"x{n}": 1 + n % 2 for n in range(9)}
    langs = [lang for lang, count in lang_counts.items() for _ in range(count)]
    random.Random(0).shuffle(langs)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 100_000),
        *(generate_text(n, 5) for n in range(len(langs))),
    ]
    rows = [
        (7 * n - 100, [None, "", "-", "web"][n % 4], lang, n % 5 or None, text)
        for n, (lang, text) in enumerate(zip(langs, texts))
    ]
    rows += [(5000, "web", "en", 1, "copy")] * 30 + [(5000, None, "en", 1, "same id")]
    rows += [(None, None, "en", None, "no id")]
    updates_by_id = {row[0]: (*row[:4], "changed") for row in rows[:500:3]}
    revised_rows = [
        *updates_by_id.values(),
        *updates_by_id.values(),
        *rows[1::2],
        (9999, None, None, None, "new"),
    ]

    manifest = build_manifest(create_df_with_conflicts(spark, SCHEMA, rows), layout)
    entries = manifest.entries(create_df_with_conflicts(spark, SCHEMA, revised_rows))
    actual = (
        entries.withColumn("checked", compute_root_from_proof("leaf", "proof"))
        .drop("position")
        .collect()
    )
    expected = []
    for row, subroot, root, proof in expected_manifest(as_dicts(rows), layout.arity):
        new_leaves = map(
            leaf_of,
            as_dicts(
                [updates_by_id[row["doc_id"]]] if row["doc_id"] in updates_by_id else []
            ),
        )
        path_digests = [
            fold(new_leaf, proof[:level])
            for new_leaf in new_leaves
            for level in range(len(proof) + 1)
        ]
        entry = row["doc_id"], leaf_of(row), subroot, root, proof
        expected.append((*entry, path_digests, [root, *path_digests][-1], root))
    assert manifest.root == root
    assert sorted(actual, key=lambda row: row[1:]) == sorted(
        expected, key=lambda row: row[1:]
    )


def test_single_row_root_equals_leaf_hash(spark):
    row = (1, None, None, None, None)
    (entry,) = (
        build_manifest(create_df_with_conflicts(spark, SCHEMA, [row]))
        .entries()
        .collect()
    )
    leaf = digest("1:1----")
    assert entry == (1, 0, leaf, leaf, leaf, [], [], leaf)


def test_empty_manifest_has_no_root(spark, tmp_path):
    docs = create_df_with_conflicts(spark, SCHEMA, [])
    manifest = build_manifest(docs)
    assert manifest.root is None and manifest.entries(docs).collect() == []
    publish_manifest(manifest.amended(docs), f"{tmp_path}/none")
    loaded = open_manifest(spark, f"{tmp_path}/none")
    assert loaded.root is None and loaded.audit(docs).collect() == []


def test_amended_manifest_matches_full_rebuild_and_can_be_published(spark, tmp_path):
    layout = ManifestLayout(arity=3, block_levels=2)
    rows = [
        (n, "web", "en" if n % 6 else None, n, generate_text(n, 3)) for n in range(40)
    ]
    rows.append((40, None, "de", None, None))
    revised_rows = [
        (*row[:4], "changed") if row[0] in (0, 1, 2, 11, 39, 40) else row
        for row in rows
    ]
    manifest = build_manifest(create_df_with_conflicts(spark, SCHEMA, rows), layout)
    amended = manifest.amended(
        create_df_with_conflicts(
            spark, SCHEMA, [*revised_rows, (99, None, "en", 1, "unknown")]
        )
    )
    assert (
        amended.root
        == expected_manifest(as_dicts(revised_rows), 3)[0][2]
        != manifest.root
    )
    assert manifest.audit(create_df_with_conflicts(spark, SCHEMA, rows)).collect() == []
    entries = amended.entries().select("doc_id", "subroot", "root", "proof").collect()
    expected = [
        (row["doc_id"], *entry)
        for row, *entry in expected_manifest(as_dicts(revised_rows), 3)
    ]
    assert sorted(entries) == sorted(expected)
    publish_manifest(amended, f"{tmp_path}/second")
    loaded = open_manifest(spark, f"{tmp_path}/second", amended.root)
    assert (
        loaded.layout == layout
        and loaded.audit(
            create_df_with_conflicts(spark, SCHEMA, revised_rows)
        ).collect()
        == []
    )
    with pytest.raises(FileExistsError):
        publish_manifest(manifest, f"{tmp_path}/second")


def test_audit_counts_duplicate_rows_and_null_ids(spark):
    def create_docs(*rows: tuple):
        return create_df_with_conflicts(
            spark, SCHEMA, [(doc_id, None, "en", None, text) for doc_id, text in rows]
        )

    unchanged_rows = (1, "kept"), (1, "kept"), (None, "kept")
    original_docs = create_docs(
        *unchanged_rows, (2, None), (3, "gone"), *[(4, "thrice")] * 3, (5, "once")
    )
    revised_docs = create_docs(
        *unchanged_rows,
        (2, ""),
        (4, "thrice"),
        *[(5, "once")] * 2,
        (6, "new"),
        (None, "new"),
    )
    assert set(build_manifest(original_docs).audit(revised_docs).collect()) == {
        (2, "changed", 1, 1),
        (3, "missing", 1, 0),
        (4, "missing", 2, 0),
        (5, "added", 0, 1),
        (6, "added", 0, 1),
        (None, "added", 0, 1),
    }


def test_rejects_corrupt_tampered_or_incomplete_manifest(spark, tmp_path):
    manifest_dir = tmp_path / "published"
    with pytest.raises(FileNotFoundError):
        open_manifest(spark, str(manifest_dir))
    docs = create_df_with_conflicts(
        spark, SCHEMA, [(n, None, None, None, "text") for n in range(3)]
    )
    publish_manifest(build_manifest(docs), str(manifest_dir))
    with pytest.raises(ValueError, match="lead to"):
        open_manifest(spark, str(manifest_dir), digest("the root of another dataset"))
    # Tamper with the published manifest by adding a forged leaf.
    forged_leaf = {
        "tree": [""],
        "doc_id": [7],
        "digest": [digest("forged")],
        "place": [9000],
    }
    pq.write_table(pa.table(forged_leaf), manifest_dir / LEAVES_DIR / "slipped.parquet")
    with pytest.raises(ValueError, match="lead to"):
        open_manifest(spark, str(manifest_dir))


def test_manifest_and_audit_jobs_detect_changed_document(spark, tiny, tmp_path):
    rows = pq.read_table(f"{tiny}/documents.parquet").to_pylist()
    rows[17]["source"] = "elsewhere"
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "documents.parquet")
    entries = manifest_entries(
        spark, tiny, revised=str(tmp_path), publish=f"{tmp_path}/kept"
    )
    (changed_entry,) = entries.filter(F.col("version_root") != F.col("root")).collect()
    assert (changed_entry.doc_id, changed_entry.version_root) == (
        rows[17]["doc_id"],
        expected_manifest(rows)[0][2],
    )
    audit = audited_documents(
        spark, str(tmp_path), manifest=f"{tmp_path}/kept", root=changed_entry.root
    )
    assert audit.collect() == [(changed_entry.doc_id, "changed", 1, 1)]
