"""Streaming versions of the load pipeline's stages."""

from pyspark.sql import DataFrame

from tripmill.operators.features import filter_valid_trips
from tripmill.operators.parsing import cast_fields
from tripmill.operators.rules import DEFAULT_LIMITS, Limits
from tripmill.operators.star import FACT_KEYS, FACT_TABLE, MEMBER_COLUMNS
from tripmill.plans.growing_star import IncrementalStar
from tripmill.schema import COORDINATES, FEATURES, MEASURES, TRIP_FIELDS
from tripmill.sources.deliveries import (
    RECORD_KEY,
    filter_box_where_present,
    read_text_records,
)
from tripmill.storage.folder import TableFolder
from tripmill.streaming.runtime import StreamJob
from tripmill.streaming.sinks import append_to


def files_to_stage(
    files: DataFrame, folder: TableFolder, limits: Limits = DEFAULT_LIMITS
) -> StreamJob:
    """Clean and transform a stream of delivered files, appending to the ``transformed`` stage."""
    records = cast_fields(read_text_records(files, (*TRIP_FIELDS, *COORDINATES)))
    trips = filter_valid_trips(filter_box_where_present(records, limits), limits)
    return append_to(
        trips.selectExpr(*RECORD_KEY, *TRIP_FIELDS, *FEATURES), folder, "transformed"
    )


def star_load(
    trips: DataFrame, folder: TableFolder, limits: Limits = DEFAULT_LIMITS
) -> StreamJob:
    """Incrementally load a star schema from a stream of trips, treating each micro-batch as one delivery.

    The job's ``read`` returns the facts with their dimensions resolved.
    """
    star = IncrementalStar(folder)
    valid_trips = filter_valid_trips(trips, limits).selectExpr(
        "trip_seq", *MEASURES, *MEMBER_COLUMNS
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        star.load(batch_df, batch_id)

    def read_facts() -> DataFrame:
        if folder.exists(FACT_TABLE):
            return star.read().resolved_facts().drop("delivery")
        template_df = valid_trips.selectExpr(
            "trip_seq",
            *(f"0L AS {key}" for key in FACT_KEYS),
            *MEASURES,
            *MEMBER_COLUMNS,
        )
        return folder.read_or_empty(FACT_TABLE, template_df.schema)

    return StreamJob(
        "star", folder, valid_trips.writeStream.foreachBatch(write_batch), read_facts
    )
