"""Jobs over a folder of tables: each takes (spark, folder) and covers its whole table.

Tables are `<name>.parquet`: documents (doc_id, text, lang, source, n_chars), labels (doc_id,
quality, toxic), pages (page_id, url, html) and embeddings (vec_id, embedding).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import bpe, language_model, license_scan, mixing, near_duplicates, quality_rules, sharding, simhash, toxicity, vector_search, warc
from strata.llm.common import read_table, shared_folder

SHARDS = tuple(f"shard-{n:03}" for n in range(64))


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    return bpe.round_trip(read_table(spark, folder, "documents"), bpe.read_ranks())


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document. A fifth of the ids is held out of learning, to measure accuracy."""
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.learn(documents, labels.where(~held_out))
    scores = toxicity.score(documents, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "abuse")


def balanced_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """As many documents as there are, with sources weighed by the root of their size, in random order."""
    documents = read_table(spark, folder, "documents")
    return mixing.mix_sources(documents, mixing.repetition_rates(documents))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to, and which of them to keep."""
    return near_duplicates.duplicate_classes(read_table(spark, folder, "documents")).drop("digest")


def license_references(spark: SparkSession, folder: str) -> DataFrame:
    """License references in every document."""
    return license_scan.scan_licenses(read_table(spark, folder, "documents"))


def most_similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the highest inner product with each fiftieth vector."""
    index = vector_search.PivotIndex.build(vector_search.whole_numbers(read_table(spark, folder, "embeddings")))
    return index.top(index.rows.where("id % 50 = 0"), 5)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as read back from WARC archives that the job writes."""
    archives = warc.write_archives(read_table(spark, folder, "pages"), shared_folder(spark))
    return warc.read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the shard that holds it."""
    return sharding.assign_shards(read_table(spark, folder, "documents"), SHARDS)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document, and whether the quality rules keep it."""
    documents = read_table(spark, folder, "documents")
    return quality_rules.judge(documents, quality_rules.learn(documents, read_table(spark, folder, "labels")))


def domain_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How much closer each document is to the good ones than to the whole table."""
    documents = read_table(spark, folder, "documents")
    good = read_table(spark, folder, "labels").where("quality = 1 AND toxic = 0")
    return language_model.score(documents, good)


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of every document, and the component that similar fingerprints link it to."""
    return simhash.linked_components(read_table(spark, folder, "documents"))
