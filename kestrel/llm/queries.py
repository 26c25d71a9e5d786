"""The operations of this package, each applied to its whole table in a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm import (bpe_chunks, hash_forest, labelled_sample, license_scan, line_rules, page_text, phrase_counts,
                         quality_model, repeated_spans, secret_scan, simhash_dedup, source_mixing, token_counts)
from kestrel.llm.word_tokens import tokenizer_path
from kestrel.sources.tables import read_table

#: Labelled texts on which the quality model and the line field are fitted, at most.
QUALITY_SAMPLE = 6_000
LINE_SAMPLE = 1_000
#: Kinds of secrets that are always reported on their own.
BASE_SECRETS = ("assign", "access", "hex")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each text is good, by a machine that never saw the labels of the held-out fifth of texts."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "n_chars")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    sample = labelled_sample.labelled_sample(documents, read_table(spark, folder, "labels").where(~held_out), QUALITY_SAMPLE)
    scored = quality_model.score_quality(documents, quality_model.learn_quality(sample))
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number and checksum of each text's token ids, and the checksum of the text they decode to."""
    path = tokenizer_path()
    encoded = bpe_chunks.encode_texts(read_table(spark, folder, "documents").select("doc_id", "text"), path).drop("text")
    return bpe_chunks.decode_texts(encoded, path).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return hash_forest.nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each text, and whether it is longer than 2048 tokens."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return token_counts.count_tokens(documents, tokenizer_path()).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
        (F.col("n_tokens") > 2048).alias("over_limit"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each text: how many of each main kind, and all spans as kind:start:end."""
    found = secret_scan.find_secrets(read_table(spark, folder, "documents").select("doc_id", "text")).drop("text")
    main = F.filter("secrets", lambda span: span["kind"].isin(*BASE_SECRETS))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")

    def count(kind):
        return F.size(F.filter("secrets", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, BASE_SECRETS), F.sha2(listed(main), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each text names or quotes."""
    return license_scan.find_licenses(read_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", F.col("n_phrases").alias("n_base"), F.col("first_phrase").alias("first_word"),
        F.col("last_phrase").alias("last_word"), F.col("phrase_labels").alias("base_labels"),
        F.col("license_labels").alias("labels"), F.col("license_score").alias("score"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each web page."""
    return page_text.extract_text(read_table(spark, folder, "pages").select("page_id", "url", "html")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of each text and the smallest id among its near duplicates."""
    return simhash_dedup.near_duplicate_components(read_table(spark, folder, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word and line statistics of each text, and whether the line rules keep it."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    field = line_rules.learn_line_field(
        labelled_sample.labelled_sample(documents, read_table(spark, folder, "labels"), LINE_SAMPLE))
    return line_rules.apply_line_rules(documents, field).drop("text")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Which texts each pass over the sources reads, and where in the pass."""
    documents = read_table(spark, folder, "documents")
    sizes = token_counts.count_tokens(documents.select("doc_id", "source", "text"), tokenizer_path(), output="tokens", table_size=0)
    return source_mixing.mix_sources(documents.select("doc_id", "source"), sizes.drop("text").checkpoint())


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each text repeat 13 or more words of an earlier one, and the checksum of the words left."""
    return repeated_spans.drop_repeated_spans(read_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def strong_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of two or three words in each language."""
    return phrase_counts.find_phrases(read_table(spark, folder, "documents").select("lang", "text"))
