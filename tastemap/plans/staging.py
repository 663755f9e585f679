"""Stage the raw files of one dialect for feature engineering."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from tastemap.functions.genres import genre_bits_from_flags
from tastemap.operators.identifiers import (
    collapse_by_id,
    get_valid_rows,
    get_rejected_rows,
)
from tastemap.runtime import union_by_name
from tastemap.sources.layouts import Dialect, FileLayout
from tastemap.sources.tables import RatingData
from tastemap.sources.text_files import parse_lines, parse_rows, read_lines
from tastemap.storage.folders import TableFolder


class StagedFiles:
    """Parses the three files into Parquet tables under ``stages``, reusing any from a previous run.

    Parsing is several times more expensive than a Parquet scan, so the ratings file, which holds nearly
    all the lines, is parsed exactly once for all downstream passes. Timestamps are dropped because the
    features do not use them.
    """

    def __init__(self, data_dir: str, dialect: Dialect, stages: TableFolder):
        self._dialect = dialect
        self._lines = {
            layout: read_lines(stages.spark, data_dir, layout)
            for layout in dialect.layouts
        }
        self._stored = stages.write_missing(
            {layout.source: partial(self._parse, layout) for layout in dialect.layouts}
        )

    def rating_data(self) -> RatingData:
        """Return all rating rows, plus the deduplicated users and movies that have no conflicting rows."""
        ratings, users, movies = (
            self._stored[layout.source] for layout in self._dialect.layouts
        )
        return RatingData(
            ratings.where("fault IS DISTINCT FROM 'blank'").drop("fault"),
            get_valid_rows(users, "user_id").drop("n_rows"),
            get_valid_rows(movies, "movie_id").select(
                "movie_id", "title", genre_bits_from_flags().alias("genre_bits")
            ),
        )

    def rows_as_listed(self, layout: FileLayout) -> DataFrame:
        """Return all parsed rows of a file, including duplicates and rejected rows."""
        return parse_rows(self._lines[layout], layout)

    def set_aside(self) -> dict[str, Callable[[], DataFrame]]:
        """Map each ``set_aside/<source>`` table name to a builder for the rows with a null or conflicting id."""
        return {
            f"set_aside/{layout.source}": partial(self._set_aside, layout)
            for layout in self._dialect.keyed
        }

    def malformed_lines(self) -> DataFrame:
        """Count malformed lines (``n_lines``) by source and fault."""
        parsed = {
            layout: parse_lines(self._lines[layout], layout)
            for layout in self._dialect.keyed
        }
        parsed[self._dialect.ratings] = self._stored[self._dialect.ratings.source]
        faults = union_by_name(
            df.select(lit(layout.source).alias("source"), "fault")
            for layout, df in parsed.items()
        )
        return (
            faults.where("fault IS NOT NULL")
            .groupBy("source", "fault")
            .agg(count("*").alias("n_lines"))
        )

    def _parse(self, layout: FileLayout) -> DataFrame:
        if layout is self._dialect.ratings:
            return parse_lines(self._lines[layout], layout).drop("line", "ts")
        return collapse_by_id(self.rows_as_listed(layout), layout.id_column)

    def _set_aside(self, layout: FileLayout) -> DataFrame:
        return get_rejected_rows(
            self.rows_as_listed(layout), self._stored[layout.source], layout.id_column
        )
