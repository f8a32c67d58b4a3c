"""Queries that run the corpus operators with production settings. Each takes a SparkSession and a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.llm import (
    jaccard,
    language,
    licenses,
    mixing,
    packing,
    secret_scan,
    tokens,
    top_k,
    warc,
)
from granary.queries import RUN_TIME
from granary.scratch import scratch_path
from granary.sources.dataset import Dataset

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).spread_table("documents")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding, after quantizing in steps of 1/64."""
    embeddings = Dataset(spark, data_dir).table("embeddings")
    vectors = embeddings.select(
        "vec_id", top_k.quantize("embedding", 64).alias("vector")
    )
    return top_k.top_k(vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one shuffled epoch, with each source's share of bytes proportional to the square root of its size."""
    return mixing.mix_sources(Dataset(spark, data_dir).table("documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from model training."""
    docs = documents(spark, data_dir).withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    )
    model = language.fit_language_model(docs.filter("not held_out"))
    return language.identify_languages(
        docs.select("doc_id", "held_out", "text"), model
    ).drop("text")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents linked by a Jaccard similarity of at least 0.9 over three-word shingles."""
    docs = Dataset(spark, data_dir).table("documents")
    return jaccard.find_near_duplicate_groups(
        docs, jaccard.SimilarityConfig(n_words=3, threshold=0.9)
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's placement in the training sequences, with a checksum of its token ids."""
    pieces = tokens.tokenize_and_split(
        documents(spark, data_dir), SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    pieces_with_checksums = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack_best_fit(
        pieces_with_checksums, SEQUENCE_TOKENS, ["doc_id", "piece"]
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, a digest of its regex-matched spans, and all detected spans."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_secrets(kind: str) -> Column:
        return (
            F.size(F.filter("secrets", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs = documents(spark, data_dir).select("doc_id", "text")
    return secret_scan.find_secrets(docs, secret_scan.fit_secret_tagger(docs)).select(
        "doc_id",
        *[count_secrets(kind) for kind, _, _ in secret_scan.PATTERNS],
        F.sha2(
            format_spans(
                F.filter("secrets", lambda span: span.kind != secret_scan.TAGGED_KIND)
            ),
            256,
        ).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        count_secrets(secret_scan.TAGGED_KIND),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a new WARC archive, read it back and return the record metadata."""
    path = scratch_path(spark, "archive")
    warc.write_archive(Dataset(spark, data_dir).table("pages"), path, RUN_TIME)
    digest = F.substring_index("payload_digest", ":", -1).alias("payload_digest")
    return warc.read_archive(spark, path).select(
        "page_id", "payload_bytes", digest, "record_type", "refers_to", "file"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licences as a comma-separated string, along with their strictest category."""
    return licenses.scan_licenses(documents(spark, data_dir)).withColumn(
        "licenses", F.array_join("licenses", ",")
    )
