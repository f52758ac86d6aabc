"""Publish and load Merkle manifests, so copies of a dataset can be verified without the original.

A published folder contains the leaves as Parquet, and a small header with the layout and the root.
Internal nodes are not stored. They are rebuilt on load, which verifies the integrity of the leaves.
"""

import json
from dataclasses import asdict

from pyspark.sql import SparkSession

from orderloom.llm.manifest import ManifestLayout, Manifest, build_manifest_from_leaves
from orderloom.sources import files

HEADER_FILE = "root.json"
LEAVES_DIR = "leaves"
LEAF_SCHEMA = "tree string, doc_id long, digest string, place long"


def publish_manifest(manifest: Manifest, folder: str) -> None:
    """Write a manifest to a new folder, header last so that a partial write cannot be opened."""
    leaves = manifest.tiers[0].withColumnRenamed("position", "place")
    if files.exists(leaves.sparkSession, folder):
        raise FileExistsError(folder)
    leaves.select("tree", "doc_id", "digest", "place").write.parquet(
        f"{folder}/{LEAVES_DIR}"
    )
    header = json.dumps(
        {"root": manifest.root, "layout": asdict(manifest.layout)}, indent=2
    )
    files.write_text(leaves.sparkSession, f"{folder}/{HEADER_FILE}", header)


def open_manifest(
    spark: SparkSession, folder: str, root: str | None = None
) -> Manifest:
    """Load a published manifest, raising ValueError if its leaves do not hash to `root`.

    `root` defaults to the one in the header, which detects corruption. To detect tampering, pass a
    trusted root stored outside the folder.
    """
    if not files.exists(spark, f"{folder}/{HEADER_FILE}"):
        raise FileNotFoundError(f"{folder} holds no finished manifest")
    header = json.loads(files.read_text(spark, f"{folder}/{HEADER_FILE}"))
    layout = ManifestLayout(
        **header["layout"] | {"fields": tuple(header["layout"]["fields"])}
    )
    leaves = spark.read.schema(LEAF_SCHEMA).parquet(f"{folder}/{LEAVES_DIR}")
    manifest = build_manifest_from_leaves(leaves, ["place", "digest"], layout)
    expected = header["root"] if root is None else root
    if manifest.root != expected:
        raise ValueError(
            f"the leaves in {folder} lead to {manifest.root}, not to {expected}"
        )
    return manifest
