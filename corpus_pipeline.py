"""Five-stage pipeline from raw documents to token ids, materializing the output of each stage.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's full output. All but
the last preserve their input columns, including extra ones. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.llm import jaccard, mixing, queries, secrets
from tallymart.llm.byte_level import Vocabulary
from tallymart.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents written mostly in one of the languages learned from the ``lang`` labels.

    Texts that are null, empty or contain no letters are always dropped. The filter uses only the
    text, so duplicate rows and rows with a null label or id get no special treatment.
    """
    return docs.filter(queries.train_language_model(docs).accepts("text"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row for the first document in each cluster.

    Null and blank texts form a single cluster. Rows with a null id are always kept.
    """
    return jaccard.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and recompute ``n_chars``. No rows are dropped, and null text stays null."""
    scanner = secrets.SecretScanner().primed_with(docs)
    redacted = docs.withColumn("text", scanner.redact("text"))
    return redacted.withColumn("n_chars", F.length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample the corpus to half its word count, balancing sources, languages and topics.

    A null source or language is treated as its own category. Null text counts as zero words.
    """
    words = mixing.split_words("text")
    mixture = queries.build_balanced_mixture(
        docs, F.size(words), mixing.vocabulary_topic(words)
    )
    return mixture.sample(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ``ids``, with digests of the ids and of the decoded text.

    Null text is treated as empty and produces no tokens.
    """
    return queries.round_trip(docs, Vocabulary.load(), with_ids=True)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mixture", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each to the shared directory."""
    docs = queries.read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
