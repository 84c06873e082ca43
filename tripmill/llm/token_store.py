"""Store a corpus as one stream of token ids, in token files that executors write and read in parallel."""

import itertools
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.errors import SettingsError
from tripmill.llm.arrays import to_binary_array, lengths_to_offsets, slice_by_weight
from tripmill.llm.encoding import Encoder
from tripmill.llm.tasks import select_id_and_text, map_batches
from tripmill.llm.token_files import TokenFileLayout, TokenFileReader, TokenFileWriter
from tripmill.operators.ordering import with_exclusive_running_sum
from tripmill.session import get_shuffle_partitions
from tripmill.storage.folder import TableFolder
from tripmill.storage.workspace import checkpoint

DEFAULT_LAYOUT = TokenFileLayout()

_FILES, _MANIFEST = "tokens", "manifest"
_WRITTEN_FILES_SCHEMA = "task_no int, file_no int, file string, n_documents bigint, n_tokens bigint, n_bytes bigint"
_IDS_PER_BATCH = 1 << 21


class TokenStore:
    """A directory of token files with a Parquet manifest that records their offsets in the token stream.

    Each task attempt writes uniquely named files, and only those listed in the manifest belong to the
    store. An executor failure therefore leaves at worst orphan files, and an incomplete store has no
    manifest. Executors access the files through ``pyarrow.fs``.
    """

    def __init__(self, folder: TableFolder):
        self.folder = folder

    def write(
        self,
        documents: DataFrame,
        encoder: Encoder,
        layout: TokenFileLayout = DEFAULT_LAYOUT,
        tokens_per_file: int = 1 << 27,
    ) -> None:
        """Encode the documents into a new store, sorted by ``doc_id``.

        Files roll over once they reach ``tokens_per_file``; documents never span files. Null or empty
        text is encoded as just the EOS token. Null ids sort last, ties are broken by text hash, and
        duplicate rows are preserved. Empty input produces an empty store.
        """
        if self.folder.exists(_MANIFEST):
            raise SettingsError(f"{self.folder.root} holds a token store already")
        location = self.folder.uri(_FILES)

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            fs, directory = FileSystem.from_uri(location)
            partition_id = TaskContext.get().partitionId()
            encoded_batches = encoder.encode(batches)
            for file_index, first_batch in enumerate(encoded_batches):
                file_name = (
                    f"{partition_id:06}-{file_index:04}-{uuid.uuid4().hex}.tokens"
                )
                n_tokens = 0
                fs.create_dir(directory)
                with fs.open_output_stream(f"{directory}/{file_name}") as stream:
                    writer = TokenFileWriter(stream, encoder.id_type, layout)
                    for doc_ids, lengths, token_ids in itertools.chain(
                        [first_batch], encoded_batches
                    ):
                        writer.add(doc_ids.to_pylist(), lengths, token_ids)
                        if (n_tokens := n_tokens + len(token_ids)) >= tokens_per_file:
                            break
                    writer.finish()
                    n_bytes = stream.tell()
                yield [
                    [partition_id],
                    [file_index],
                    [file_name],
                    [len(writer.doc_ids)],
                    [n_tokens],
                    [n_bytes],
                ]

        sort_keys = (F.asc_nulls_last("doc_id"), F.xxhash64("text"))
        # Identical rows can be in any order, so salt with the partition id to avoid skew from duplicate documents.
        salted_texts = select_id_and_text(documents).withColumn(
            "split_no", F.spark_partition_id()
        )
        sorted_texts = salted_texts.repartitionByRange(
            *sort_keys, "split_no"
        ).sortWithinPartitions(*sort_keys)
        written_files = checkpoint(
            map_batches(sorted_texts, write_files, _WRITTEN_FILES_SCHEMA)
        )
        manifest_df = with_exclusive_running_sum(
            written_files, [], ["task_no", "file_no"], "n_tokens", "start"
        )
        self.folder.append(_MANIFEST, manifest_df.drop("task_no", "file_no"))

    def manifest(self) -> DataFrame:
        """Return each ``file`` with its ``n_documents``, ``n_tokens``, ``n_bytes`` and stream offset ``start``."""
        return self.folder.read(_MANIFEST)

    def read(self) -> DataFrame:
        """Read each document's ``doc_id``, stream offset ``start``, ``n_tokens`` and ``ids`` from the token files.

        Token ids are encoded as little-endian 32-bit integers.
        """
        location = self.folder.uri(_FILES)

        def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            fs, directory = FileSystem.from_uri(location)
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                with fs.open_input_file(f"{directory}/{entry['file']}") as stream:
                    reader = TokenFileReader(stream)
                    offsets = lengths_to_offsets(reader.doc_tokens)
                    for row_slice in slice_by_weight(reader.doc_tokens, _IDS_PER_BATCH):
                        token_ids = reader.ids(
                            offsets[row_slice.start], offsets[row_slice.stop]
                        ).astype(np.dtype("<u4"))
                        lengths = reader.doc_tokens[row_slice]
                        yield [
                            reader.doc_ids[row_slice],
                            entry["start"] + offsets[row_slice],
                            lengths,
                            to_binary_array(token_ids, lengths),
                        ]

        entries = (
            self.manifest()
            .select("file", "start")
            .repartition(get_shuffle_partitions(self.folder.spark))
        )
        return map_batches(
            entries,
            read_files,
            "doc_id bigint, start bigint, n_tokens bigint, ids binary",
        )
