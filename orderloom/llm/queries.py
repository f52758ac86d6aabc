"""Jobs with a (spark, data) signature that run each corpus operator over its full input table.

The operators produce the actual outputs: texts, spans, sequences and files. These jobs summarize
those outputs, replacing large content with digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.columns import coalesce_zero
from orderloom.llm.decontamination import find_leaks
from orderloom.llm.documents import texts_by_id
from orderloom.llm.infilling import InfillingConfig, fill_in_middle, restore_text
from orderloom.llm.jaccard_join import cluster_similar_documents
from orderloom.llm.language import fit_languages
from orderloom.llm.licenses import scan_licenses
from orderloom.llm.manifest import build_manifest
from orderloom.llm.manifest_files import open_manifest, publish_manifest
from orderloom.llm.packing import pack_sequences
from orderloom.llm.quality import fit_quality
from orderloom.llm.substring_dedup import deduplicate_substrings
from orderloom.llm.tables import in_fold, read_corpus
from orderloom.llm.token_files import read_token_files, write_token_files
from orderloom.llm.topk_search import quantize, top_inner_products
from orderloom.llm.toxicity import ToxicityModel, fit_toxicity
from orderloom.llm.warc_reader import read_warc
from orderloom.llm.warc_writer import write_warc
from orderloom.sources.tables import DataSource
from orderloom.sources.workspace import resolve_output_folder


def nearest_vectors(spark: SparkSession, data: DataSource, *, k: int = 5) -> DataFrame:
    """Return the top `k` other embeddings by score for each embedding whose id is divisible by 50.

    The score is the inner product after quantizing each component x to floor(256 * x).
    """
    embeddings = read_corpus(spark, data, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", 256).alias("vector"))
    return top_inner_products(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k)


def repeated_passages(
    spark: SparkSession, data: DataSource, *, window: int = 100
) -> DataFrame:
    """Report substring deduplication counts and the SHA-256 of each document's remaining text."""
    return deduplicate_substrings(read_corpus(spark, data, "documents"), window).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def archived_pages(
    spark: SparkSession, data: DataSource, *, out: str | None = None
) -> DataFrame:
    """Write pages to WARC files, read them back and report each page's record metadata."""
    pages = read_corpus(spark, data, "pages")
    records = read_warc(
        write_warc(pages, resolve_output_folder(spark, out, "archived_pages"))
    )
    headers = F.col("fields")
    is_response = headers["warc-type"] == "response"
    payload_bytes = F.when(is_response, F.length("payload")).otherwise(
        F.col("declared_bytes")
    )
    declared_digest = F.substring_index(headers["warc-payload-digest"], ":", -1)
    return records.select(
        headers["warc-page-id"].cast("long").alias("page_id"),
        payload_bytes.alias("payload_bytes"),
        F.when(is_response, F.sha1("payload"))
        .otherwise(declared_digest)
        .alias("payload_digest"),
        headers["warc-type"].alias("record_type"),
        headers["warc-refers-to-page-id"].cast("long").alias("refers_to"),
    )


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a toxicity model on 80% of the labels, holding out the rest for evaluation."""
    return fit_toxicity(docs, labels.filter(~in_fold(0, of=5)))


def toxicity_scores(spark: SparkSession, data: DataSource) -> DataFrame:
    """Report each document's toxicity probability and the span of its first toxic sentence."""
    docs = texts_by_id(read_corpus(spark, data, "documents"))
    model = train_toxicity_model(docs, read_corpus(spark, data, "labels"))
    first_toxic_span = F.get("verdict.offending", 0)
    return docs.select("doc_id", model.judge(F.col("text")).alias("verdict")).select(
        "doc_id",
        in_fold(0, of=5).alias("held_out"),
        "verdict.score",
        (F.col("verdict.score") >= 0.5).cast("int").alias("predicted"),
        F.size("verdict.offending").alias("n_offending"),
        first_toxic_span["start"].alias("offence_start"),
        first_toxic_span["end"].alias("offence_end"),
    )


def stored_tokens(
    spark: SparkSession, data: DataSource, *, out: str | None = None
) -> DataFrame:
    """Write the corpus to token files with EOS id 2, read them back and summarize each document."""
    folder = resolve_output_folder(spark, out, "stored_tokens")
    write_token_files(read_corpus(spark, data, "documents"), folder, end_id=2)
    tokenized_docs = read_token_files(spark, folder)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def benchmark_leaks(spark: SparkSession, data: DataSource) -> DataFrame:
    """Report contaminated documents with the benchmark item and the fraction of it matched."""
    return find_leaks(
        read_corpus(spark, data, "documents"), read_corpus(spark, data, "benchmark")
    )


def license_findings(spark: SparkSession, data: DataSource) -> DataFrame:
    """Report each document's licences from phrase matches (the base labels) and template matches.

    The score is 1 for a phrase match, otherwise the highest template containment, or 0 if neither
    matches.
    """

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    phrase_labels = F.col("phrases.label")
    positions = F.col("phrases.word")
    notice_labels = F.filter("notices", lambda notice: ~notice["superseded"])["label"]
    score = F.when(F.size(positions) > 0, 1.0).otherwise(
        coalesce_zero(F.array_max("notices.containment"))
    )
    return scan_licenses(read_corpus(spark, data, "documents")).select(
        "doc_id",
        "n_words",
        F.size(positions).cast("long").alias("n_base"),
        F.array_min(positions).alias("first_word"),
        F.array_max(positions).alias("last_word"),
        format_labels(phrase_labels).alias("base_labels"),
        format_labels(F.concat(phrase_labels, notice_labels)).alias("labels"),
        score.alias("score"),
    )


def packed_pieces(spark: SparkSession, data: DataSource) -> DataFrame:
    """Pack the corpus into 1024-token sequences with EOS id 0 and report each piece."""
    sequences = pack_sequences(read_corpus(spark, data, "documents"), end_id=0)
    return piece_report(sequences).drop("token_ids")


def piece_report(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its token ids and their CRC-32."""
    byte_offset, byte_length = (
        4 * F.col(name).cast("int") for name in ("offset", "length")
    )
    token_ids = F.substring("token_ids", byte_offset + 1, byte_length)
    return sequences.select("sequence_id", "token_ids", F.inline("pieces")).select(
        "doc_id",
        "start",
        "length",
        F.crc32(token_ids).alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        token_ids.alias("token_ids"),
    )


def document_languages(spark: SparkSession, data: DataSource) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the documents."""
    docs = read_corpus(spark, data, "documents")
    held_out = in_fold(2, of=4)
    prediction = fit_languages(docs.filter(~held_out)).identify(F.col("text"))
    classified_docs = texts_by_id(docs).select("doc_id", prediction.alias("verdict"))
    return classified_docs.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("verdict.lang").alias("lang_pred"),
        "verdict.score",
        "verdict.family",
    )


def near_copies(spark: SparkSession, data: DataSource) -> DataFrame:
    """Report each document's near-duplicate cluster and link count.

    Uses a Jaccard similarity threshold of 0.8 on five-word shingles.
    """
    clusters = cluster_similar_documents(read_corpus(spark, data, "documents"))
    return clusters.select("doc_id", "class_id", "n_links")


def infilled_texts(
    spark: SparkSession, data: DataSource, *, unit: str = InfillingConfig.unit
) -> DataFrame:
    """Report each document's fill-in-the-middle split, with output and round-trip digests.

    Splits fall on `unit` boundaries: 'word', 'line' or 'character'.
    """
    return fill_in_middle(
        read_corpus(spark, data, "documents"), InfillingConfig(unit=unit)
    ).select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore_text("output", "form"), 256).alias("restored_sha256"),
    )


def manifest_entries(
    spark: SparkSession,
    data: DataSource,
    *,
    revised: str | None = None,
    publish: str | None = None
) -> DataFrame:
    """Return each document's digest and its inclusion proof for the corpus's Merkle root.

    `revised` is an optional path to a later version of the corpus. Each document that differs there
    gets the root that would result from applying only that change. `publish` is an optional new
    directory to write the manifest to, for use by `audited_documents`.
    """
    manifest = build_manifest(read_corpus(spark, data, "documents"))
    if publish:
        publish_manifest(manifest, publish)
    return manifest.entries(
        read_corpus(spark, revised, "documents") if revised else None
    )


def audited_documents(
    spark: SparkSession, data: DataSource, *, manifest: str, root: str | None = None
) -> DataFrame:
    """Return the documents modified, removed or added since `manifest` was published.

    The manifest itself is verified first, against `root` if provided.
    """
    return open_manifest(spark, manifest, root).audit(
        read_corpus(spark, data, "documents")
    )


def quality_scores(spark: SparkSession, data: DataSource) -> DataFrame:
    """Predict each document's probability of being high quality, training on 80% of the labels."""
    docs = texts_by_id(read_corpus(spark, data, "documents"))
    held_out = in_fold(0, of=5)
    model = fit_quality(docs, read_corpus(spark, data, "labels").filter(~held_out))
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.score(F.col("text"))
    )
    scored = scored.toDF("doc_id", "held_out", "score")
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
