"""Apply functions to size-bounded Arrow batches of text on the executors."""

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripmill.functions.expressions import quoted
from tripmill.llm.arrays import slice_by_weight
from tripmill.storage.folder import TableFolder

BATCH_BYTES = 2 << 20
# Spark strings may contain arbitrary bytes, but Arrow and the tokenizers require valid UTF-8.
SANITIZED_TEXT = "make_valid_utf8(coalesce(string(text), ''))"
# The columns that ``wrap_rows`` packs each input row into.
WRAPPED_COLUMNS = ("text", "text_is_null", "other_columns")

_PACKAGE_DIR = Path(__file__).parents[1]
_contexts_with_library: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors via shared storage, once per context, so they need not install it."""
    if spark.sparkContext in _contexts_with_library or not _PACKAGE_DIR.is_dir():
        return
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for source in _PACKAGE_DIR.rglob("*.py"):
            zip_file.writestr(
                str(source.relative_to(_PACKAGE_DIR.parent)), source.read_bytes()
            )
    folder = TableFolder.scratch(spark, "code")
    name = f"tripmill-{uuid.uuid4().hex}.zip"
    folder.write_file(name, archive.getvalue())
    spark.sparkContext.addPyFile(folder.uri(name))
    _contexts_with_library.add(spark.sparkContext)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: StructType | str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields lists of columns, casting them to ``schema``."""
    ship_library(df.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def apply_with_schema(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(apply_with_schema, schema)


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a long and ``text`` as a non-null, valid UTF-8 string."""
    return documents.selectExpr("bigint(doc_id) AS doc_id", f"{SANITIZED_TEXT} AS text")


def wrap_rows(documents: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``extra_columns`` and pack each row into ``WRAPPED_COLUMNS`` to avoid collisions with computed columns."""
    return documents.selectExpr(
        *extra_columns, "text", "text IS NULL", "struct(* EXCEPT (text))"
    ).toDF(*extra_columns, *WRAPPED_COLUMNS)


def unwrap_rows(wrapped: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Restore the original ``columns`` of rows packed by ``wrap_rows``."""
    return wrapped.selectExpr(
        "other_columns.*", "if(text_is_null, NULL, text) AS text"
    ).select(*map(quoted, columns))


def split_batches(
    batches: Iterable[pa.RecordBatch], batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each contains at most ``batch_bytes`` of ``text``, or a single oversized row."""
    for batch in batches:
        for row_slice in slice_by_weight(
            pc.binary_length(batch["text"]).to_numpy(), batch_bytes
        ):
            yield batch[row_slice]


def map_texts(
    documents: DataFrame,
    func: Callable[[pa.Array], Sequence],
    schema: str,
    keep_columns: Sequence[str],
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to batches of text, returning ``keep_columns`` and the computed ``schema`` columns for every row.

    No shuffle is required. A computed column replaces a passthrough column with the same name.
    """
    computed_schema = StructType.fromDDL(schema)
    passthrough_columns = [
        name for name in keep_columns if name.lower() not in computed_schema.names
    ]
    aliases = {
        name: "text" if name == "text" else f"kept_{i}"
        for i, name in enumerate(passthrough_columns)
    }
    input_df = documents.selectExpr(
        f"{SANITIZED_TEXT} AS text",
        *(
            f"{quoted(name)} AS {alias}"
            for name, alias in aliases.items()
            if name != "text"
        ),
    )

    def add_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in split_batches(batches, batch_bytes):
            yield [*(batch[alias] for alias in aliases.values()), *func(batch["text"])]

    fields = [
        input_df.schema[alias] for alias in aliases.values()
    ] + computed_schema.fields
    return map_batches(input_df, add_columns, StructType(fields)).toDF(
        *passthrough_columns, *computed_schema.names
    )
