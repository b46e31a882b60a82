"""The corpus operators applied, with production settings, to the tables of an input folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm import (bit_slices, exact_dedup, language, licenses, mixing, packing, quality, shingle_join,
                         vector_codes, warc, wrappers)
from keelson.llm.store import stored
from keelson.llm.vectors import whole_numbers
from keelson.session import table_path


def read(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Table ``name`` of the input folder, whole."""
    return spark.read.parquet(table_path(sf_dir, name))


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, which document with the same text stays."""
    docs = read(spark, sf_dir, "documents").select("doc_id", "text")
    return exact_dedup.mark_duplicates(docs, "doc_id", "text").select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, how many words of it a mix of the sources takes."""
    plan = mixing.plan_mix(read(spark, sf_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target",
                       (F.col("copies") * F.col("size")).alias("taken"), "copies")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in training sequences of 2048 tokens."""
    return packing.pack(read(spark, sf_dir, "documents"), packing.tokenizer_file())


def page_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page as its WARC record states it, after writing and reading the archives."""
    return warc.archive_round_trip(read(spark, sf_dir, "pages"))


def shingle_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, its group of documents whose 4-word shingles overlap by 85%."""
    return shingle_join.similar_groups(read(spark, sf_dir, "documents"), width=4, percent=85)


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of those not held out."""
    docs = read(spark, sf_dir, "documents")
    model = language.learn(docs.where(~language.held_out("doc_id")))
    return language.identify(docs, model).select(
        "doc_id", language.held_out("doc_id").alias("held_out"), "lang_pred", "score", "rejected")


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text statistics of every document, and whether the quality rules keep it."""
    docs = read(spark, sf_dir, "documents")
    return quality.apply_rules(docs, quality.learn(docs, read(spark, sf_dir, "labels")))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    return wrappers.extract(read(spark, sf_dir, "pages"))


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The license notices in every document."""
    return licenses.scan_licenses(read(spark, sf_dir, "documents"))


def compressed_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every vector as a code of 16 bytes, with its error and that of all vectors of its label."""
    vectors = whole_numbers(read(spark, sf_dir, "embeddings"), scale=256)
    books = vector_codes.learn(vectors, parts=16, entries=64, rounds=2)
    coded = stored(vector_codes.encode(vectors, books), "codes")
    totals = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(vector_codes.fingerprint(books)).alias("codebooks_sha256"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every twentieth vector the 20 others with the highest inner product."""
    vectors = whole_numbers(read(spark, sf_dir, "embeddings"), scale=64)
    return bit_slices.search(bit_slices.build_index(vectors), vectors.where("vec_id % 20 = 0"), count=20)
