"""Replay of archived data through a streaming job, to test the job or rebuild its tables."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from skyledger.functions.times import from_seconds, to_seconds
from skyledger.streaming.feed import Feed
from skyledger.warehouse import Warehouse


def split_by_arrival(
    archive: DataFrame, arrival_column: str, num_batches: int
) -> list[DataFrame]:
    """Split an archive into batches of roughly equal size, ordered by arrival time."""
    arrival = col(arrival_column)
    probabilities = [i / num_batches for i in range(1, num_batches)]
    cutoffs = archive.select(to_seconds(arrival).alias("at")).approxQuantile(
        "at", probabilities, 0.01
    )
    before_cutoff = [
        lit(False),
        *(arrival < from_seconds(lit(int(c))) for c in cutoffs),
        lit(True),
    ]
    return [
        archive.filter(~start & end) for start, end in itertools.pairwise(before_cutoff)
    ]


def replay(
    feed: Feed, archive: DataFrame, arrival_column: str, num_batches: int = 3
) -> DataFrame:
    """Replay an archive in batches, restarting the job for each, and return the final output."""
    landing_table = Warehouse.scratch(archive.sparkSession).table("landing.replay")
    for batch_df in split_by_arrival(archive, arrival_column, num_batches):
        landing_table.append(batch_df)
        feed.catch_up(landing_table.location)
    return feed.read()
