"""Match out-of-range alarms to operator response notes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, struct, when
from pyspark.sql.streaming import StreamingQuery

from eventlake.functions.clock import SECONDS_PER_HOUR, epoch_to_utc_date
from eventlake.functions.numbers import floor_div, is_finite
from eventlake.operators.events import filter_dated_readings
from eventlake.skew.lookup import SkewAwareLookup
from eventlake.storage.scratch import materialize
from eventlake.streaming.runner import StreamConfig, stream_to_tables
from eventlake.tables.changes import append, merge
from eventlake.tables.pinned import CommitMetadata, SnapshotTable

# Maximum delay after an alarm for a note to count as its response.
RESPONSE_WINDOW_SECONDS = SECONDS_PER_HOUR

_EVENT_KEYS = ["asset_number", "ts"]


def match_alarms(readings: DataFrame, folder: str, run: StreamConfig) -> StreamingQuery:
    """Maintain one row per alarm, matched to the asset's first note in the following hour, if any.

    Alarms and notes can arrive arbitrarily out of order, so both are persisted in tables under ``folder``. Each
    micro-batch matches new alarms against nearby stored notes, and new notes against nearby stored alarms.
    """
    spark = readings.sparkSession
    value = col("sensor_value")
    is_alarm = is_finite(value) & ((value < 0) | (value >= 1))
    events = (
        filter_dated_readings(readings)
        .select(
            *_EVENT_KEYS, is_alarm.alias("is_alarm"), col("description").alias("note")
        )
        .filter(col("is_alarm") | col("note").isNotNull())
    )
    notes_table = SnapshotTable.create(
        spark, f"{folder}/notes", _select_notes(events).schema, ["event_day"]
    )
    alarm_schema = _earliest_responses(
        _match_next_note(_select_alarms(events), _select_notes(events))
    ).schema
    alarms_table = SnapshotTable.create(
        spark, f"{folder}/alarms", alarm_schema, ["event_day"]
    )

    def merge_alarms(
        table: SnapshotTable, batch: DataFrame, metadata: CommitMetadata
    ) -> None:
        new_alarms = _select_alarms(batch)
        new_notes = _select_notes(batch)
        responses = _match_next_note(
            new_alarms.unionByName(
                _read_nearby_rows(table, new_notes, -RESPONSE_WINDOW_SECONDS).select(
                    *_EVENT_KEYS
                )
            ),
            new_notes.unionByName(
                _read_nearby_rows(notes_table, new_alarms, RESPONSE_WINDOW_SECONDS)
            ),
        )
        merge(
            table,
            responses,
            _EVENT_KEYS,
            lambda existing, updates: _earliest_responses(
                existing.unionByName(updates)
            ),
            metadata,
        )

    def append_notes(
        table: SnapshotTable, batch: DataFrame, metadata: CommitMetadata
    ) -> None:
        append(table, _select_notes(batch), metadata)

    return stream_to_tables(
        events,
        run,
        {alarms_table: merge_alarms, notes_table: append_notes},
        prepare=materialize,
    )


def read_alarms(spark: SparkSession, folder: str) -> DataFrame:
    """Read the alarms maintained by `match_alarms`. The note columns are null for unmatched alarms."""
    alarms = SnapshotTable(spark, f"{folder}/alarms").read()
    return alarms.select(
        "asset_number", col("ts").alias("alarm_ts"), "answer.note_ts", "answer.note"
    )


def _select_alarms(events: DataFrame) -> DataFrame:
    return events.filter("is_alarm").select(*_EVENT_KEYS).distinct()


def _select_notes(events: DataFrame) -> DataFrame:
    """Deduplicate notes by asset and timestamp. Keep the one that sorts first, as only it can be a response."""
    notes = events.filter(col("note").isNotNull())
    return notes.groupBy(*_EVENT_KEYS).agg(
        F.min("note").alias("note"), epoch_to_utc_date(col("ts")).alias("event_day")
    )


def _read_nearby_rows(
    table: SnapshotTable, events: DataFrame, offset_seconds: int
) -> DataFrame:
    """Read stored rows for each event's asset in the time buckets containing ``ts`` or ``ts + offset_seconds``."""
    if not table.files:
        return table.read()
    ts = col("ts")
    bucket = floor_div(ts, RESPONSE_WINDOW_SECONDS).alias("block")
    endpoints = events.select(
        "asset_number", explode(array(ts, ts + offset_seconds)).alias("ts")
    )
    bucket_counts = endpoints.groupBy(
        "asset_number", bucket, epoch_to_utc_date(ts).alias("event_day")
    ).count()
    lookup = SkewAwareLookup(
        bucket_counts, ["asset_number", "block", "event_day"], weight="count"
    )
    return lookup.join(
        table.read(table.files_in_partitions(lookup.rows)).select("*", bucket),
        "left_semi",
    ).drop("block")


def _match_next_note(alarms: DataFrame, notes: DataFrame) -> DataFrame:
    """As-of join each alarm to the next note in its response window, scanning its bucket and the next in reverse."""
    ts, note = col("ts"), col("note")
    bucket = floor_div(ts, RESPONSE_WINDOW_SECONDS)
    candidate_notes = notes.select(
        *_EVENT_KEYS, note, explode(array(bucket, bucket - 1)).alias("block")
    )
    # Alarms have a null note and sort first on ties, which excludes same-timestamp notes from their window frame.
    descending_window = Window.partitionBy("asset_number", "block").orderBy(
        ts.desc(), note.asc_nulls_first()
    )
    next_note = F.min(when(note.isNotNull(), struct(ts.alias("note_ts"), note))).over(
        descending_window
    )
    response = when(col("next.note_ts") - ts <= RESPONSE_WINDOW_SECONDS, col("next"))
    return (
        alarms.withColumn("block", bucket)
        .unionByName(candidate_notes, allowMissingColumns=True)
        .withColumn("next", next_note)
        .filter(note.isNull())
        .select(
            *_EVENT_KEYS,
            response.alias("answer"),
            epoch_to_utc_date(ts).alias("event_day"),
        )
    )


def _earliest_responses(responses: DataFrame) -> DataFrame:
    return responses.groupBy(*_EVENT_KEYS, "event_day").agg(
        F.min("answer").alias("answer")
    )
