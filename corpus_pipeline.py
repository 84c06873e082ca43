"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All stages except
the last preserve their input columns. Every stage accepts an empty DataFrame; see the operators'
docstrings for how nulls, ties and duplicate rows are handled.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tripmill.errors import SettingsError
from tripmill.llm.decontamination import drop_contaminated
from tripmill.llm.encoding import Encoder
from tripmill.llm.packing import pack_documents
from tripmill.llm.quality import drop_low_quality
from tripmill.llm.queries import END_ID, PIECE_COLUMNS, TRAINING_VOCABULARY
from tripmill.llm.secret_scan import redact_secrets
from tripmill.llm.simhash import SimHashConfig, drop_near_duplicates
from tripmill.llm.tables import read_corpus_table, get_tokenizer_path
from tripmill.session import build_session
from tripmill.sources.tables import spread
from tripmill.storage.folder import TableFolder
from tripmill.storage.journal import CommitLog


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, empty, too short, repetitive, or outliers for their language and source."""
    return drop_low_quality(spread(docs, "doc_id"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping a single row with the lowest ID in each group."""
    return drop_near_duplicates(
        spread(docs, "doc_id"), SimHashConfig(shingle_words=3, max_distance=2)
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(
        spread(docs, "doc_id"), read_corpus_table(spark, sf_dir, "benchmark")
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and update ``n_chars`` to the redacted text's length. No rows are dropped."""
    return redact_secrets(docs, length_column="n_chars")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and return its pieces with their token ``ids`` and positions in the packed sequences."""
    encoder = Encoder(spark, get_tokenizer_path(TRAINING_VOCABULARY), END_ID)
    return pack_documents(spread(docs, "doc_id"), encoder).selectExpr(
        *PIECE_COLUMNS, "ids"
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scans", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each stage's output to the shared scratch folder."""
    folder = TableFolder.scratch(spark, "corpus")
    *_, last_stage = run_stages(sf_dir, folder)
    return folder.read(last_stage)


def run_stages(data_dir: str, folder: TableFolder) -> dict[str, int]:
    """Write each stage's output to ``folder`` under the stage name, and return the row count per stage.

    A stage is committed only once its output is fully written, so an interrupted run resumes after the last
    committed stage. Raises ``SettingsError`` if ``folder`` holds a run for a different data directory.
    """
    commit_log = CommitLog(folder, "progress")
    source = str(data_dir).rstrip("/")
    progress = commit_log.latest() or {"source": source, "rows": {}}
    if progress["source"] != source:
        raise SettingsError(
            f"{folder.root} holds the stages of {progress['source']}, not of {source}"
        )
    docs = read_corpus_table(folder.spark, data_dir, "documents")
    for name, stage in STAGES:
        if name not in progress["rows"]:
            progress["rows"][name] = folder.replace(
                name, stage(folder.spark, docs, data_dir)
            ).row_count
            commit_log.record(progress)
        docs = folder.read(name)
    return progress["rows"]


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and print each stage's output row count."""
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output",
        help="where the stages are stored; the same folder again resumes a stopped run",
    )
    args = parser.parse_args(argv)
    for name, row_count in run_stages(
        args.data_dir, TableFolder(build_session(), args.output)
    ).items():
        print(f"{name}: {row_count:,} rows")


if __name__ == "__main__":
    main()
