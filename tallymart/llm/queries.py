"""Jobs that take ``(spark, source_dir)`` and run an operator over a whole stored table.

Where an operator returns full texts, the job reports their digests, which are enough to compare
two runs. Call the operator directly to get the texts.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.llm import bit_sliced, bpe, fingerprints, mixing, secrets
from tallymart.llm.byte_level import Vocabulary
from tallymart.llm.corpus import keyed_text_or_empty
from tallymart.llm.de_bruijn import remove_repeated_paths
from tallymart.llm.jaccard import jaccard_join
from tallymart.llm.language import LanguageModel, fit_language_model
from tallymart.llm.neighbours import with_predecessor
from tallymart.llm.suffix_array import remove_repeated_passages
from tallymart.llm.tasks import make_arrow_udf
from tallymart.operators.sizes import input_bytes
from tallymart.scratch import materialize

# Weight each source, language and topic by its token count to this power, to upweight rare ones.
MIXING_EXPONENT = 0.5
MIXING_KEEP_FRACTION = 0.5

# Near-duplicate edit limit: this many characters or this fraction of the length, whichever is more.
NEAR_COPY_EDITS, NEAR_COPY_EDIT_RATE = 32, 0.1

_SMALL_TABLE_BYTES = 128 * 1024 * 1024
_BYTES_PER_TASK = 1024 * 1024


def read_table(
    spark: SparkSession, source_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read ``<source_dir>/<table_name>.parquet``, which may be a file or a directory.

    A small single file is repartitioned, since it would otherwise be processed on a single core.
    """
    df = spark.read.parquet(f"{source_dir}/{table_name}.parquet")
    size_bytes = input_bytes(df, enough=_SMALL_TABLE_BYTES)
    if (
        not 2 * _BYTES_PER_TASK <= size_bytes <= _SMALL_TABLE_BYTES
        or len(df.inputFiles()) > 1
    ):
        return df
    return df.repartition(
        min(spark.sparkContext.defaultParallelism, size_bytes // _BYTES_PER_TASK)
    )


def fingerprint_edit_sensitivity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint every document and measure how sensitive the fingerprints are to edits.

    The edit replaces a document's second half with the beginning of the next document, in
    descending id order with wraparound. ``near_edited`` and ``near_next`` are the similarity of the
    original fingerprint to those of the edited text and of the next document.
    """
    docs = read_table(spark, source_dir).select(
        F.col("doc_id").cast("bigint"),
        keyed_text_or_empty().alias("text"),
        fingerprints.fingerprint("text").alias("own"),
    )
    length = F.length("text")
    half = F.floor(length / 2).cast("int")
    edited = F.concat(
        F.left("text", length - half), F.left(keyed_text_or_empty("next.text"), half)
    )
    pairs_df = with_predecessor(docs, "doc_id", "next").select(
        "doc_id",
        length.cast("bigint").alias("n_chars"),
        edited.alias("edited_text"),
        "own",
        F.coalesce("next.own", "own").alias("next"),
    )
    return pairs_df.withColumn(
        "edited", fingerprints.fingerprint("edited_text")
    ).select(
        "doc_id",
        "n_chars",
        F.sha2("edited_text", 256).alias("edited_sha256"),
        fingerprints.as_hex("own").alias("fingerprint"),
        fingerprints.as_hex("edited").alias("edited_fingerprint"),
        fingerprints.fingerprint_similarity("own", "edited").alias("near_edited"),
        fingerprints.fingerprint_similarity("own", "next").alias("near_next"),
    )


def edit_distance_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster documents whose character edit distance is small relative to their length."""
    docs = read_table(spark, source_dir)
    return fingerprints.cluster_by_edit_distance(
        docs, NEAR_COPY_EDITS, edit_rate=NEAR_COPY_EDIT_RATE
    )


def ngram_jaccard_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return jaccard_join(read_table(spark, source_dir))


def secret_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each document's secrets by kind, and list all of them as kind:start:end.

    A span covers the full match; for an assignment, from the keyword to the end of the value.
    ``base_sha256`` is the digest of that list, excluding spans detected only by compression.
    """
    docs = read_table(spark, source_dir)
    scanner = secrets.SecretScanner().primed_with(docs)

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda finding: finding["kind"].isin(*kinds))

    def to_sortable_span(finding: Column) -> Column:
        kind = finding["kind"]
        start = finding["match_start"]
        span = F.concat_ws(":", kind, start, finding["end"]).alias("span")
        return F.struct(start, F.array_position(F.lit(list(secrets.KINDS)), kind), span)

    def format_spans(findings: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(findings, to_sortable_span))["span"], ","
        )

    def count_findings(kind: str) -> Column:
        return F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")

    return docs.select("doc_id", scanner.findings("text").alias("found")).select(
        "doc_id",
        *map(count_findings, secrets.SECRET_PATTERNS),
        F.sha2(format_spans(filter_by_kind(*secrets.SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("found")).alias("spans"),
        count_findings(secrets.NOVEL),
    )


def build_balanced_mixture(
    docs: DataFrame, tokens: Column | str, topic: Column | str
) -> mixing.Mixture:
    """Fit a mixture that rebalances the sources, languages and topics of ``docs``."""
    axes = [mixing.Axis(value, MIXING_EXPONENT) for value in ("source", "lang", topic)]
    return mixing.fit_mixture(docs, tokens, axes, MIXING_KEEP_FRACTION)


def source_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's probability in the balanced mixture, with a ``sampled`` flag."""
    docs = read_table(spark, source_dir)
    words_df = docs.select(
        "doc_id", "source", "lang", mixing.split_words("text").alias("words")
    )
    features_df = materialize(
        words_df.withColumns(
            {
                "topic": mixing.vocabulary_topic("words"),
                "n_tokens": F.size("words").cast("bigint"),
            }
        ).drop("words")
    )
    weighted_df = build_balanced_mixture(
        features_df, "n_tokens", "topic"
    ).with_probability(features_df)
    return weighted_df.withColumn("sampled", mixing.is_sampled("probability"))


def bit_sliced_top_k(spark: SparkSession, source_dir: str) -> DataFrame:
    """Search all embeddings for the top ten matches of each one whose id is divisible by 100."""
    vectors_df = bit_sliced.quantize_vectors(
        read_table(spark, source_dir, "embeddings")
    )
    return bit_sliced.top_k(
        bit_sliced.build_index(vectors_df), vectors_df.filter("vec_id % 100 = 0")
    )


def de_bruijn_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove 50-word windows seen in an earlier document, using de Bruijn graph compaction."""
    return _build_removal_report(remove_repeated_paths(read_table(spark, source_dir)))


def suffix_array_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove passages of 50 or more words seen in an earlier document, using a suffix array."""
    return _build_removal_report(
        remove_repeated_passages(read_table(spark, source_dir))
    )


def bpe_round_trip(
    spark: SparkSession, source_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode every document with the ``tokenizer`` file, and report digests of both."""
    return round_trip(read_table(spark, source_dir), Vocabulary.load(tokenizer))


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, with_ids: bool = False
) -> DataFrame:
    """Return each row's id, token count, token id and text digests, and optionally token ids."""
    codec = bpe.Codec(vocabulary)

    def encode_and_decode(texts: pa.Array) -> dict:
        ids = codec.encode(texts)
        packed = (row.values.to_numpy().astype("<u4") for row in ids)
        return {
            "n_tokens": ids.value_lengths(),
            "ids_sha256": [sha256(row).hexdigest() for row in packed],
            "decoded_sha256": [
                sha256(t.as_buffer()).hexdigest() for t in codec.decode(ids)
            ],
            "ids": ids,
        }

    schema = "n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    round_trip_udf = make_arrow_udf(
        encode_and_decode,
        schema + (", ids array<int>" if with_ids else ""),
        bpe.TRIE_BYTES,
    )
    return docs.select("doc_id", round_trip_udf("text").alias("trip")).select(
        "doc_id", "trip.*"
    )


def language_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict every document's language, with 20% ``held_out`` from training for evaluation."""
    docs = read_table(spark, source_dir)
    predicted = train_language_model(docs).predict("text").alias("predicted")
    return docs.select("doc_id", _is_held_out().alias("held_out"), predicted).select(
        "doc_id",
        "held_out",
        F.col("predicted.language").alias("lang_pred"),
        "predicted.score",
    )


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train the language model on the ``docs`` that are not held out."""
    return fit_language_model(docs.filter(~_is_held_out()))


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def _build_removal_report(cleaned_df: DataFrame) -> DataFrame:
    text_digest = F.sha2("text", 256).alias("kept_sha256")
    return cleaned_df.select("doc_id", "n_words", "n_removed", text_digest, "removed")
