"""Predefined corpus queries, each applying one operator to a full table in a data directory."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    map_entries,
    sha2,
    size,
    transform,
)

from tradeloom.llm.bpe import Vocabulary, encode_and_decode
from tradeloom.llm.cotraining import cotrain, score_quality
from tradeloom.llm.decontamination import flag_contamination
from tradeloom.llm.language_id import identify_languages, train_language_profiles
from tradeloom.llm.line_rules import apply_line_rules
from tradeloom.llm.minhash import near_duplicate_classes
from tradeloom.llm.personal_data import BASE_RECOGNISERS, find_personal_data
from tradeloom.llm.text_scoring import score_texts, train_text_model
from tradeloom.llm.warc import read_warc, resolve_revisits, write_warc
from tradeloom.workspace import generate_unique_path


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``pages``, ``labels`` or ``benchmark`` table from a data directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def load_word_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the uncased 49k vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return Vocabulary.from_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )


def in_fold(fold: int, n_folds: int) -> Column:
    """Check fold membership using the CRC-32 of ``doc_id``. Documents with a null ID belong to every fold."""
    return coalesce(crc32(col("doc_id").cast("string")) % n_folds == fold, lit(True))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether deduplication keeps the document."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))


NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                      '[^\x20\x09-\x0D]+') AS words
    FROM documents),
placed AS (SELECT doc_id, len(words) AS n, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM worded),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five AS shingle FROM placed
    WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= greatest(n - 4, 1)),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
shared AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS n FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT shared.* FROM shared JOIN sizes a ON a.doc_id = shared.doc_id JOIN sizes b ON b.doc_id = other
    WHERE 100 * n >= 75 * (a.n_shingles + b.n_shingles - n)),
reach AS (
    SELECT doc_id, doc_id AS origin FROM documents UNION SELECT other, origin FROM reach JOIN links USING (doc_id))
SELECT doc_id, n_shingles, min(origin) AS component_id, doc_id = min(origin) AS kept
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n_shingles
"""


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and repetition counts, and its filter result after per-host boilerplate removal."""
    return apply_line_rules(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words",
    )


LINE_QUALITY_SQL = r"""
WITH texts AS (
    SELECT doc_id, source AS host, coalesce(text, '') AS text, count(*) OVER (PARTITION BY source) AS peers,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
placed AS (SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts),
windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER text || ' ' || lead(word, 2) OVER text AS three
    FROM placed WINDOW text AS (PARTITION BY doc_id ORDER BY place)),
repeated AS (SELECT * FROM windows QUALIFY count(three) OVER (PARTITION BY doc_id, three) > 1),
repeats AS (SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(3) AS steps (step) GROUP BY ALL),
lines AS (
    SELECT doc_id, host, peers, line, len(line_words) AS n_line_words,
           count(DISTINCT doc_id) OVER (
               PARTITION BY host, regexp_replace(lower(array_to_string(line_words, ' ')), '[0-9]+', '0', 'g')) AS n
    FROM (SELECT *, regexp_extract_all(line, '[^\x20\x09-\x0D]+') AS line_words
          FROM (SELECT doc_id, host, peers, unnest(string_split(text, chr(10))) AS line FROM texts))
    WHERE len(line_words) > 0),
per_text AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n_dup, count(*) FILTER (is_frequent) AS n_lines_gone,
           sum(n_line_words) FILTER (is_frequent) AS n_words_gone
    FROM (SELECT *, n > 10 OR (n >= 3 AND 100 * n > 30 * peers) AS is_frequent FROM lines) GROUP BY doc_id),
measured AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, coalesce(n_dup, 0) AS n_dup_lines,
           coalesce(repeats.n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
           coalesce(n_lines_gone, 0) AS lines_gone, n_words - coalesce(n_words_gone, 0)::BIGINT AS n_left
    FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN per_text USING (doc_id))
SELECT * EXCLUDE (lines_gone, n_left), NOT base_failed AND n_left >= 20 AND 100 * n_left >= 20 * n_words AS kept,
       lines_gone AS n_removed_lines, n_words - n_left AS n_removed_words
FROM measured
"""


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts and span digest for the four base kinds, plus span offsets for all kinds."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    base_kinds = [recogniser.kind for recogniser in BASE_RECOGNISERS]
    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def archive_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write pages to WARC files in ``output`` (by default a new shared directory) and read them back."""
    output_dir = output or generate_unique_path(spark, "warc")
    write_warc(read_table(spark, data_dir, "pages"), output_dir)
    records = read_warc(spark, output_dir).select(
        "record_id",
        "record_type",
        "refers_to",
        col("fields")["page-id"].cast("long").alias("page_id"),
        length("payload").cast("long").alias("payload_bytes"),
        "payload_digest",
        col("n_segments").cast("long"),
    )
    return resolve_revisits(
        records, ["page_id", "payload_bytes", "payload_digest"]
    ).select(
        "page_id",
        coalesce("payload_bytes", "original.payload_bytes").alias("payload_bytes"),
        coalesce("payload_digest", "original.payload_digest").alias("payload_digest"),
        "record_type",
        col("original.page_id").alias("refers_to"),
        "n_segments",
    )


def text_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document likelihood under a context tree and a unigram baseline, both trained on 90% of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(0, 10)
    model = train_text_model(docs.where(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality probability and filter result from a classifier co-trained on ``labels``."""
    docs = read_table(spark, data_dir, "documents")
    model = cotrain(docs, read_table(spark, data_dir, "labels"))
    return score_quality(docs, model).select(
        "doc_id", "score", "kept", "content_score", "metadata_score"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's main language and mixture (e.g. ``en:0.7,fr:0.3``), training on 75% of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    proportions = transform(
        map_entries("proportions"),
        lambda entry: concat_ws(":", entry.key, F.round(entry.value, 2)),
    )
    return identify_languages(
        docs, train_language_profiles(docs.where(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        array_join(proportions, ",").alias("mixture"),
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token IDs and decoded text."""
    texts = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_and_decode(
        texts, load_word_vocabulary(tokenizer_dir), packed=True
    ).select(
        "doc_id",
        (length("ids") / 4).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a ``benchmark`` item, verbatim or with different numbers, names or units."""
    return flag_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
