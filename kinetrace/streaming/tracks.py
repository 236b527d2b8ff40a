"""Stateful track processing across micro-batches.

The ``tails`` state table stores the last few rows of each track. When a track receives new rows, its state
rows are prepended, so the micro-batch can be processed as a regular set of tracks. The stream therefore uses the
same steps and hot-key handling as the batch jobs, and results do not depend on batch boundaries.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    ifnull,
    lit,
    min_by,
    row_number,
    struct,
)

from kinetrace.functions.numeric import all_not_null
from kinetrace.operators.buckets import choose_bucket_count, gathered, left_spread
from kinetrace.operators.ordering import (
    RANGE,
    materialize_range_partitions,
    running_max,
    add_running_aggregates,
)
from kinetrace.operators.skew import find_hot_keys, route_by_hot_keys
from kinetrace.operators.tracks import (
    RECORDED_TRACK_SPEC,
    TRACK_HASH,
    WindowStep,
    TrackSpec,
    apply_track_steps,
    total_window_radius,
)
from kinetrace.schemas import ARRIVAL_ORDER
from kinetrace.session import run_concurrently
from kinetrace.sources.storage import materialize_bucketed
from kinetrace.streaming.batches import (
    TRACK_PARTITION,
    BatchHandler,
    append_batch,
    is_staged,
    read_affected_partitions,
    replace_partitions,
    track_partition_id,
)

# 0 for rows in the current batch; for state rows, the 1-based position from the end of the track.
_AGE = "age"


@dataclass(frozen=True)
class StatefulTrackProcessor:
    """Applies window steps to a stream. The steps may read only ``columns``.

    Rows are processed in ``arrival`` order. A row is accepted if its keys are non-null and it sorts after all
    earlier rows of its track, so late, duplicate and corrected frames are dropped. Steps that look ``ahead`` rows
    forward update that many earlier results, which are then re-emitted. Row numbering starts at the oldest state
    row, so windows must use a stride of one.
    """

    steps: Sequence[WindowStep]
    columns: Sequence[str]
    spec: TrackSpec = RECORDED_TRACK_SPEC
    arrival: Sequence[str] = ARRIVAL_ORDER
    ahead: int = 0

    def handler(self, output_path: str, handle: BatchHandler) -> BatchHandler:
        """Return a batch handler that applies the steps to raw rows and passes the results to ``handle``.

        The handler maintains ``tails`` and appends each batch's accepted, late and null-key row counts to ``intake``.
        """
        state_path = f"{output_path}/tails"

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            spark = batch_df.sparkSession
            has_keys = all_not_null([*self.spec.row_key, *self.arrival])
            input_columns = dict.fromkeys(
                [*self.spec.row_key, *self.arrival, *self.columns]
            )
            new_df = batch_df.filter(has_keys).select(
                *input_columns, lit(0).alias(_AGE), track_partition_id()
            )
            if is_staged(spark, state_path, batch_id):
                # State is written last, so a previous attempt has already completed all other writes.
                replace_partitions(new_df, TRACK_PARTITION, state_path, batch_id)
                return

            hot_keys = find_hot_keys(new_df, self.spec.key)
            combined_df = read_affected_partitions(
                state_path, new_df.schema, new_df
            ).unionByName(new_df)
            n_buckets = choose_bucket_count(spark, combined_df.count())
            accepted_df = route_by_hot_keys(
                combined_df,
                hot_keys,
                ordinary=lambda df: self._admit(gathered(df, self.spec.key, n_buckets)),
                hot=lambda df: left_spread(self._admit_in_ranges(df)),
            )
            accepted_df = materialize_bucketed(
                accepted_df, "admitted", TRACK_HASH, n_buckets
            )
            tracks_df = accepted_df.drop(TRACK_HASH)
            result_df = apply_track_steps(
                accepted_df, *self.steps, spec=self.spec
            ).drop(TRACK_HASH)
            run_concurrently(
                spark,
                lambda: handle(
                    result_df.filter(col(_AGE) <= self.ahead).drop(
                        _AGE, TRACK_PARTITION
                    ),
                    batch_id,
                ),
                lambda: append_batch(
                    _compute_ingest_counts(batch_df, has_keys, tracks_df),
                    f"{output_path}/intake",
                    batch_id,
                ),
            )
            replace_partitions(
                self._tails(tracks_df), TRACK_PARTITION, state_path, batch_id
            )

        return process_batch

    def _arrival_order(self) -> list:
        return [desc(_AGE), *self.arrival]

    def _admit(self, df: DataFrame) -> DataFrame:
        position = struct(*self.spec.order)
        track_window = Window.partitionBy(*self.spec.key, TRACK_HASH).orderBy(
            *self._arrival_order()
        )
        previous_max = F.max(position).over(
            track_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_in_order = ifnull(position > previous_max, lit(True))
        return (
            df.withColumn("_advances", is_in_order)
            .filter("_advances")
            .drop("_advances")
        )

    def _admit_in_ranges(self, df: DataFrame) -> DataFrame:
        """Hot-key variant of ``_admit``: keep each frame's first message unless a later frame arrived before it."""
        first_message = min_by(
            struct(*df.columns), struct(-col(_AGE), *self.arrival)
        ).alias("_row")
        deduplicated_df = (
            df.groupBy(*self.spec.row_key).agg(first_message).select("_row.*")
        )
        partitioned_df = materialize_range_partitions(
            deduplicated_df, [*self.spec.key, *self._arrival_order()]
        )
        positions_df = partitioned_df.withColumn("_position", struct(*self.spec.order))
        aggregates = {"_furthest": running_max("_position")}
        running_max_df = add_running_aggregates(
            positions_df,
            self.spec.key,
            self._arrival_order(),
            aggregates,
            stretch=col(RANGE),
        )
        return running_max_df.filter(col("_position") == col("_furthest")).select(
            df.columns
        )

    def _tails(self, tracks_df: DataFrame) -> DataFrame:
        # Spark also applies the window group limit before the shuffle, so no task receives an entire track.
        latest_first_window = Window.partitionBy(*self.spec.key).orderBy(
            *map(desc, self.spec.order)
        )
        max_state_rows = max(total_window_radius(self.steps) + self.ahead, 1)
        return tracks_df.withColumn(
            _AGE, row_number().over(latest_first_window)
        ).filter(col(_AGE) <= max_state_rows)


def _compute_ingest_counts(
    batch_df: DataFrame, has_keys: Column, accepted_df: DataFrame
) -> DataFrame:
    """Return a single row with the batch's accepted, late and null-key row counts."""
    combined_df = batch_df.select(has_keys.alias("keyed")).unionByName(
        accepted_df.select(_AGE), allowMissingColumns=True
    )
    n_accepted = count_if(col(_AGE) == 0)
    is_keyed = col("keyed")
    counts_df = combined_df.agg(
        n_accepted, count_if(is_keyed) - n_accepted, count_if(~is_keyed)
    )
    return counts_df.toDF("n_accepted", "n_late", "n_unkeyed")
