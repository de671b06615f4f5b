"""Split a file stream's micro-batch into smaller batches of bounded size.

Spark's file source delivers whole files regardless of size. The sink therefore processes one row range at a
time and journals each range before and after merging it. A restart skips completed ranges and replays an
interrupted one with the same bounds, even if the size limit has since changed.
"""

from bisect import bisect_right
from collections.abc import Callable
from contextlib import ExitStack
from functools import cached_property
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from martloom.folders import Folder, cached

_FILE_POSITION_COLUMNS = {
    "_file_time": "unix_micros(_metadata.file_modification_time)",
    "_file": "_metadata.file_path",
    "_file_row": "_metadata.row_index",
}
_FIRST, _END = "0", "end"


def with_file_positions(file_stream: DataFrame) -> DataFrame:
    """Add the columns that :class:`Batches` orders rows by: file modification time, file path and row index."""
    return file_stream.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in _FILE_POSITION_COLUMNS.items())
    )


class Batches(ExitStack):
    """Splits the micro-batch ``label`` into row ranges. Empty marker files in ``folder`` record their bounds."""

    def __init__(self, micro_batch: DataFrame, folder: str, label: str):
        super().__init__()
        self._delivery, self._label = micro_batch, label
        self._journal = Folder(micro_batch.sparkSession, f"{folder}/{label}")
        self._start, completed = _FIRST, self._recorded("done")
        while self._start in completed:
            self._start = completed[self._start]

    def remain(self) -> bool:
        return self._start != _END

    def merge_next(
        self, merge: Callable[[DataFrame, str], None], max_rows: int | None
    ) -> None:
        """Call ``merge`` with the next row range and a label unique to that range."""
        start = self._start
        if not (end := self._recorded("begun").get(start)):
            end = (
                str(int(start) + max_rows)
                if max_rows and int(start) + max_rows < self._firsts[-1]
                else _END
            )
            self._journal.write_text(f"{start}.{end}.begun", "")
        start_filter = F.lit(True) if start == _FIRST else ~self._before(int(start))
        end_filter = F.lit(True) if end == _END else self._before(int(end))
        merge(
            self._delivery.filter(start_filter & end_filter).drop(
                *_FILE_POSITION_COLUMNS
            ),
            f"{self._label}-{start}",
        )
        self._journal.write_text(f"{start}.{end}.done", "")
        self._start = end

    def _recorded(self, state: str) -> dict[str, str]:
        return dict(name.split(".")[:2] for name in self._journal.find(f"*.{state}"))

    @cached_property
    def _files(self) -> list[Row]:
        """The micro-batch's files in order, with row counts. Counting also caches it for subsequent ranges."""
        return sorted(
            self.enter_context(cached(self._delivery))
            .groupBy("_file_time", "_file")
            .count()
            .collect()
        )

    @cached_property
    def _firsts(self) -> list[int]:
        """The starting row offset of each file, followed by the total row count."""
        return list(
            accumulate((row_count for _, _, row_count in self._files), initial=0)
        )

    def _before(self, row_offset: int) -> Column:
        file_index = bisect_right(self._firsts, row_offset) - 1
        mtime, path, _ = self._files[file_index]
        in_file = (F.col("_file") == path) & (
            F.col("_file_row") < row_offset - self._firsts[file_index]
        )
        return (F.col("_file_time") < mtime) | (
            (F.col("_file_time") == mtime) & ((F.col("_file") < path) | in_file)
        )
