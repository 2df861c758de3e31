"""Jobs over a folder of Parquet tables: each applies one operator to its whole table."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalflow.llm import (
    archives, boilerplate, centroids, decontaminate, exact_copies, merge_tokens, quality, secrets, simhash, substrings,
)
from vitalflow.llm.shared import read_table

MODEL = "piece_bpe_32k.model"
GOOD = 0.3  # texts that score less are rejected


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of the documents, never learned from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's record, read back from web archives that hold each payload once."""
    found = archives.archived(read_table(spark, data_dir, "pages"))
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds secrets, with counts by pattern."""
    found = secrets.find_secrets(read_table(spark, data_dir, "documents"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    by_pattern = F.filter("spans", lambda s: s["kind"] != "learned")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(by_pattern), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def quality_model(docs: DataFrame, spark: SparkSession, data_dir: str) -> quality.QualityModel | None:
    labels = read_table(spark, data_dir, "labels")
    return quality.learn(docs, labels.where(~held_out(F.col("doc_id"))))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, and whether it is good enough to keep."""
    docs = read_table(spark, data_dir, "documents")
    model = quality_model(docs, spark, data_dir)
    scored = docs.select("doc_id", quality.quality_score(F.col("text"), model, spark).alias("score"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= GOOD).cast("int").alias("predicted"))


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that its source repeats on many of its pages."""
    return boilerplate.drop_boilerplate(read_table(spark, data_dir, "documents"), "doc_id", "source", "text")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and from which items."""
    docs = read_table(spark, data_dir, "documents")
    hits = decontaminate.benchmark_hits(docs, read_table(spark, data_dir, "benchmark"), F.col("text"))
    found = docs.select("doc_id", hits.alias("hits")).select(
        "doc_id", "hits.n_words", F.size("hits.places").cast("bigint").alias("n_hit"), "hits.items")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        decontaminate.is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document, by SimHash over four-word shingles."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=4, distance=4)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                        "component_id")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy that stays, the newest of its group."""
    return exact_copies.exact_copies(read_table(spark, data_dir, "documents"), keep="largest")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of ids and decoded text for every document."""
    encoded = merge_tokens.encode_documents(read_table(spark, data_dir, "documents"),
                                            os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of 20 words that stand earlier in the collection."""
    found = substrings.drop_repeated_passages(read_table(spark, data_dir, "documents"))
    removed = F.aggregate("factors", F.lit(0).cast("bigint"), lambda n, f: n + f["end"] - f["start"])
    return found.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every vector, with how tight its cluster and the whole clustering are."""
    found = centroids.cluster_vectors(read_table(spark, data_dir, "embeddings"), "sha2(concat('3:', vec_id), 256)")
    sums = {row["cluster"]: row["sum"] for row in found.assigned.groupBy("cluster").agg(F.sum("distance").alias("sum")).collect()}
    clusters = [(k, sums.get(k, 0), sum(sums.values()), hashlib.sha256(",".join(map(str, middle)).encode()).hexdigest())
                for k, middle in enumerate(found.centroids.tolist())]
    about = spark.createDataFrame(clusters, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return found.assigned.join(about, "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
