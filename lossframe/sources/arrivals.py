"""Incremental file discovery: detect files added to a directory since the last read, without storing a file list.

A directory's state is its latest modification time (the high-water mark) and a hash of all file names, sizes and
modification times. If the files up to a previous high-water mark still match that state's hash, all other files are
new and can be selected by modification time. Spark pushes that filter down to the file listing, so older files are
not opened.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from lossframe.sources import files


class ListingState(NamedTuple):
    """A file listing's hash and latest modification time. ``newest`` is in microseconds since the Unix epoch."""

    fingerprint: int
    newest: int


def state(
    spark: SparkSession, path: str, up_to: ListingState | None = None
) -> ListingState:
    """Return the listing state of all files under ``path``, or those no newer than ``up_to``. Reads metadata only."""
    listing = files.list_data_files(spark, path)
    if up_to:
        listing = listing.filter(between(None, up_to))
    fingerprint, max_mtime = listing.agg(
        files.listing_hash(), unix_micros(F.max("modificationTime"))
    ).first()
    return ListingState(fingerprint or 0, max_mtime or 0)


def is_append_only(
    spark: SparkSession, path: str, previous_state: ListingState
) -> bool:
    """Return False if a file was deleted, rewritten, or added with a time at or before the previous high-water mark."""
    return state(spark, path, up_to=previous_state) == previous_state


def between(start: ListingState | None, end: ListingState) -> Column:
    """Build a scan filter for files modified after ``start`` (if given) and no later than ``end``.

    The upper bound also excludes files that arrive while the scan is being planned or executed.
    """
    modified_at = col("_metadata.file_modification_time")
    within_upper_bound = modified_at <= timestamp_micros(lit(end.newest))
    return (
        within_upper_bound & (modified_at > timestamp_micros(lit(start.newest)))
        if start
        else within_upper_bound
    )
