"""Identify a table's landed files and restrict reads to a selection of them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from tallymill.operators.joins import broadcast_if_small
from tallymill.session import materialize

_FILE_ID_EXPR = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"
_MODIFICATION_TIME_EXPR = "_metadata.file_modification_time"


def identify_files(files_df: DataFrame) -> DataFrame:
    """Return each file's ``landed_at`` time and a ``landed_file`` ID that changes on rewrite."""
    return files_df.selectExpr(
        f"{_FILE_ID_EXPR} AS landed_file", f"{_MODIFICATION_TIME_EXPR} AS landed_at"
    )


@dataclass(frozen=True)
class FileSelection:
    """A subset of a table's files. Defaults to all files.

    Attributes:
        listed: DataFrame with the ``landed_file`` ID of each selected file.
        since: Lower bound on modification time, in epoch microseconds. Older files are not opened.
    """

    listed: DataFrame | None = None
    since: int | None = None

    @classmethod
    def of(cls, file_ids_df: DataFrame) -> FileSelection:
        """Create a selection from rows returned by :func:`identify_files`."""
        observation = Observation()
        since = expr("coalesce(unix_micros(min(landed_at)), 0) AS since")
        return cls(
            materialize(file_ids_df.observe(observation, since), "files"),
            observation.get["since"],
        )

    def pick(self, df: DataFrame, *columns: str) -> DataFrame:
        """Filter to rows from the selected files, returning the given columns (default: all).

        ``df`` must come directly from a file reader so that ``_metadata`` is available.
        """
        if self.since is not None:
            df = df.filter(
                f"{_MODIFICATION_TIME_EXPR} >= timestamp_micros({self.since})"
            )
        if self.listed is None:
            return df.selectExpr(*columns) if columns else df
        df = df.selectExpr(*columns or "*", f"{_FILE_ID_EXPR} AS landed_file")
        selected_df = df.join(
            broadcast_if_small(self.listed), "landed_file", "left_semi"
        )
        return selected_df.drop("landed_file")


ALL_FILES = FileSelection()
