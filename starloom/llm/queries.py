"""Jobs over the shared tables: each applies one operator to a whole table and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import backoff, language, maxscore, near_copies, packing, piece_lattice, secrets, shards, simhash, token_counts, vantage, vector_codes
from starloom.llm.frames import checkpointed
from starloom.operators.sizing import bounded_broadcast


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shard_documents(spark: SparkSession, base: str) -> DataFrame:
    """Sixteen shards of documents with equal row counts; documents with one text lie together."""
    docs = _table(spark, base, "documents")
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64("text").alias("text_hash"),
    )
    placed = shards.assign_shards(rows, ["text_hash", "text_crc32", "size"], shards=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def count_document_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Token counts of all documents, and which exceed a context of 4096 tokens."""
    return token_counts.count_tokens(_table(spark, base, "documents"), _tokenizer("piece_bpe_32k.model"), limit=4096)


def scan_document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Counts and positions of the secrets in all documents."""
    docs = _table(spark, base, "documents")
    model = secrets.train_secret_model(secrets.labelled_strings(docs))
    found = secrets.find_secrets(docs.select("doc_id", "text"), model).select("doc_id", "secrets")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    base_spans = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(listed(base_spans), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def identify_document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = _table(spark, base, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4 == 2
    model = language.train_language_model(docs.filter(~held_out).select("text", "lang"))
    found = language.identify_language(docs.select("doc_id", "text"), model)
    return found.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        F.col("language.score").alias("score"),
        F.col("language.rejected").alias("rejected"),
    )


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    found = vantage.nearest_neighbours(_table(spark, base, "embeddings"), "id % 20 = 0", k=20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def top_embedding_matches(spark: SparkSession, base: str) -> DataFrame:
    """The 10 best matches of every hundredth embedding by quantised weights."""
    found = maxscore.top_matches(_table(spark, base, "embeddings"), "id % 100 = 0", k=10)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def pack_all_documents(spark: SparkSession, base: str) -> DataFrame:
    """All documents in training sequences of at most 4096 tokens."""
    return packing.pack_documents(_table(spark, base, "documents"), _tokenizer("word_bpe_49k.json"), end_id=1, capacity=4096)


def near_copy_documents(spark: SparkSession, base: str) -> DataFrame:
    """The class of near copies of every document, named by its smallest ``doc_id``."""
    return near_copies.near_copy_classes(_table(spark, base, "documents")).select("doc_id", "class_id")


def encode_documents(spark: SparkSession, base: str) -> DataFrame:
    """The piece ids of every document, and whether they decode to its text."""
    docs = _table(spark, base, "documents").select("doc_id", "text")
    return piece_lattice.encode_pieces(docs, _tokenizer("piece_bpe_32k.model"), checked="round_trip").select("doc_id", "piece_ids", "round_trip")


def score_all_documents(spark: SparkSession, base: str) -> DataFrame:
    """How predictable every document is from the runs of up to three words in all others."""
    return backoff.score_documents(_table(spark, base, "documents"), order=3)


def fingerprint_documents(spark: SparkSession, base: str) -> DataFrame:
    """The fingerprint of every document, and the smallest ``doc_id`` among those it is linked to."""
    found = simhash.near_duplicates(_table(spark, base, "documents"), bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def compress_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Codes of four bytes for all embeddings, with their errors alone and by label."""
    rows = _table(spark, base, "embeddings").filter("vec_id is not null")
    codes, codebooks = vector_codes.compress_vectors(rows.withColumn("_row", F.struct("vec_id", "label")), id_col="_row")
    numbers = F.array(*[F.conv(F.substring(F.hex("code"), 4 * i + 1, 4), 16, 10).cast("int") for i in range(4)])
    code = F.array_join(F.transform(numbers, lambda n: F.lower(F.lpad(F.hex(n), 2, "0"))), "")
    codes = checkpointed(codes.select("id.vec_id", "id.label", code.alias("code"), "error"))
    per_label = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    both = codes.join(bounded_broadcast(per_label), F.col("label").eqNullSafe(F.col("_label")))
    return both.select("vec_id", "code", "error", "label_error", F.lit(codebooks.fingerprint() if codebooks else None).alias("codebooks_sha256"))
