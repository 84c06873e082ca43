"""Predefined report queries over the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tripmill.functions.expressions import literal
from tripmill.llm.decontamination import find_leaks
from tripmill.llm.encoding import Encoder
from tripmill.llm.packing import DEFAULT_PACKING, pack_documents
from tripmill.llm.quality import evaluate_quality
from tripmill.llm.secret_scan import BASE_RULES, find_secrets
from tripmill.llm.simhash import find_near_duplicate_groups
from tripmill.llm.tables import read_corpus_table, read_documents, get_tokenizer_path
from tripmill.llm.token_counts import count_tokens
from tripmill.llm.token_store import TokenStore
from tripmill.llm.toxicity import train_toxicity
from tripmill.storage.folder import TableFolder

TRAINING_VOCABULARY = "word_bpe_49k.json"
END_ID = 2
COUNTING_MODEL = "piece_bpe_32k.model"
PIECE_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "crc32(ids) AS ids_crc32",
    "doc_tokens",
    "sequence_id",
    "offset",
)

_IS_HELD_OUT = "crc32(binary(string(doc_id))) % 5 = 0"

# DuckDB reference query for ``benchmark_leaks``: a naive join of document n-grams with benchmark n-grams.
BENCHMARK_LEAKS_SQL = r"""
WITH split AS (
    SELECT *, row_number() OVER () AS text_no,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM (
        SELECT doc_id, NULL AS item_id, text FROM documents
        UNION ALL SELECT NULL, coalesce(item_id::VARCHAR, ''), text FROM benchmark
    )
), texts AS MATERIALIZED (
    SELECT text_no, doc_id, item_id, words, len(words) AS n_words FROM split
), passages AS (
    SELECT *, list(word) OVER (PARTITION BY text_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (SELECT text_no, item_id, n_words, unnest(words) AS word, unnest(range(n_words)) AS place FROM texts)
), windows AS (
    SELECT item_id, word, ahead, len(ahead) AS width FROM passages
    WHERE item_id IS NOT NULL AND len(ahead) = least(n_words, 10)
), beginnings AS (
    SELECT text_no, place, ahead[1:width] AS ahead FROM passages
    JOIN (SELECT DISTINCT word, width FROM windows) USING (word)
    WHERE item_id IS NULL
), hits AS (
    SELECT text_no, count(DISTINCT hit) AS n_hit, list_sort(list(DISTINCT item_id)) AS item_ids
    FROM (SELECT *, unnest(range(place, place + width)) AS hit FROM beginnings JOIN windows USING (ahead))
    GROUP BY text_no
)
SELECT doc_id, n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, item_ids IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (text_no)
WHERE item_id IS NULL
"""


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document are covered by benchmark 10-grams, and which items match."""
    leaks = find_leaks(
        read_documents(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )
    return leaks.selectExpr(
        "doc_id",
        "n_words",
        "bigint(array_size(hit_words)) AS n_hit",
        "bigint(array_size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "array_size(hit_words) > 0 AS contaminated",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out the labels of 20% of documents from training."""
    documents = read_documents(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels").filter(
        f"NOT ({_IS_HELD_OUT})"
    )
    scores = train_toxicity(documents, labels).score(documents)
    return scores.selectExpr(
        "doc_id",
        f"{_IS_HELD_OUT} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans, with counts and a digest for the three base rules."""

    def serialize_spans(spans: str) -> str:
        return f"array_join(transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    def filter_by_kind(*kinds: str) -> str:
        return f"filter(spans, span -> span.kind IN ({', '.join(map(literal, kinds))}))"

    kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_corpus_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        *(f"bigint(array_size({filter_by_kind(kind)})) AS n_{kind}" for kind in kinds),
        f"sha2({serialize_spans(filter_by_kind(*kinds))}, 256) AS base_sha256",
        f"{serialize_spans('spans')} AS spans",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into cost-balanced 4,096-token sequences and return the position of each piece."""
    encoder = Encoder(spark, get_tokenizer_path(TRAINING_VOCABULARY), END_ID)
    return pack_documents(read_documents(spark, data_dir), encoder).selectExpr(
        *PIECE_COLUMNS
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups.selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the training sequence length."""
    counts = count_tokens(
        read_documents(spark, data_dir), get_tokenizer_path(COUNTING_MODEL)
    )
    return counts.selectExpr(
        "doc_id",
        "n_bytes",
        "n_tokens",
        f"n_tokens > {DEFAULT_PACKING.capacity} AS over_limit",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, and whether it is an outlier for its language and source."""
    return evaluate_quality(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "array_join(outliers, ',') AS outliers",
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read back each document's offset, length and checksum."""
    store = TokenStore(TableFolder.scratch(spark, "tokens"))
    encoder = Encoder(spark, get_tokenizer_path(TRAINING_VOCABULARY), END_ID)
    store.write(read_corpus_table(spark, data_dir, "documents"), encoder)
    return store.read().selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )
