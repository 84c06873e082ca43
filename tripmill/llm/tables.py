"""Read corpus tables from a data directory and locate tokenizer vocabulary files."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tripmill.errors import SettingsError
from tripmill.sources.tables import spread, table_path

TOKENIZER_DIR = "TOKENIZER_DIR"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``benchmark``, ``labels`` or ``conversations`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it if there are too few input files to use all cores."""
    return spread(read_corpus_table(spark, data_dir, "documents"), "doc_id")


def get_tokenizer_path(file_name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    directory = directory or os.environ.get(TOKENIZER_DIR)
    if not directory:
        raise SettingsError(f"set {TOKENIZER_DIR} to the folder that holds {file_name}")
    return Path(directory, file_name)
