"""Turns raw documents into training tokens, stage by stage.

Each stage takes what the one before it kept and returns the columns of
``documents``; the last returns token ids. ``run`` writes every stage's result
as Parquet to the shared folder in ``spark.checkpoint.dir`` and reads it again,
so a lost executor costs no more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm import bpe_chunks, labelled_sample, line_rules, secret_scan, simhash_dedup, source_mixing, token_counts
from kestrel.llm.queries import LINE_SAMPLE
from kestrel.llm.word_tokens import tokenizer_path
from kestrel.session import job_folder
from kestrel.sources.tables import read_table


def keep_good_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts that are too short, repeat themselves or consist mostly of boilerplate lines."""
    labels = read_table(spark, sf_dir, "labels")
    field = line_rules.learn_line_field(labelled_sample.labelled_sample(docs.select("doc_id", "text"), labels, LINE_SAMPLE))
    return line_rules.apply_line_rules(docs, field).where("kept").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one text of each group of near duplicates."""
    return simhash_dedup.drop_near_duplicates(docs).select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces credentials inside texts; every text stays."""
    masked = secret_scan.mask_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats texts of small sources so that sources weigh more alike; every text stays at least once.

    Rows come in the order in which the mixture reads them, so repeats of a text stand far apart.
    """
    sizes = token_counts.count_tokens(docs.select("doc_id", "source", "text"), tokenizer_path(), output="tokens", table_size=0)
    mixed = source_mixing.mix_sources(docs, sizes.drop("text").checkpoint())
    return mixed.repartitionByRange("pass", "position").sortWithinPartitions("pass", "position").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each text, packed as little-endian unsigned 32-bit integers."""
    return bpe_chunks.encode_texts(docs, tokenizer_path()).select("doc_id", "source", "lang", "token_ids")


STAGES = [
    ("quality rules", keep_good_lines),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("source mixing", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs, folder = read_table(spark, sf_dir, "documents"), job_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
