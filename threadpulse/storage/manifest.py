"""A writer's commit log, which lets readers discover new data without listing data files."""

from __future__ import annotations

from bisect import bisect_left
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit

from threadpulse.storage.location import Location


class Manifest:
    """A log of entries numbered consecutively from 0. Each is a small JSON file written once, after its data."""

    def __init__(self, folder: Location):
        self.folder = folder

    def __contains__(self, number: int) -> bool:
        return self._file(number).exists()

    def __getitem__(self, number: int) -> dict[str, Any]:
        return self._file(number).read_json()

    def count(self) -> int:
        """Count entries by exponential search, since listing the folder would get slower with every commit."""
        bound = 1
        while bound - 1 in self:
            bound *= 2
        return bisect_left(
            range(bound - 1), True, lo=bound // 2, key=lambda number: number not in self
        )

    def add(self, number: int, **entry: Any) -> None:
        """Commit an entry, unless it has already been committed."""
        self._file(number).write_json_once({"number": number, **entry})

    def table(self, schema: str) -> DataFrame:
        """Read all entries as a DataFrame with ``number`` and the fields in ``schema``."""
        return self.folder.spark.read.schema(f"number bigint, {schema}").json(
            self.folder.path
        )

    def stream(self, max_entries: int | None = None) -> DataFrame:
        """Stream the ``number`` of each entry as it is committed, for :func:`get_latest_entry_number`."""
        reader = self.folder.spark.readStream.schema("number bigint")
        return (
            reader.option("maxFilesPerTrigger", max_entries) if max_entries else reader
        ).json(self.folder.path)

    def _file(self, number: int) -> Location:
        return self.folder / f"{number:012}.json"


def get_latest_entry_number(batch_df: DataFrame, last_seen: int) -> int:
    """Return the highest entry number across a micro-batch and ``last_seen``.

    Readers consume all entries up to this number, so the order in which Spark discovers the files does not matter.
    """
    return batch_df.agg(greatest(F.max("number"), lit(last_seen))).first()[0]
