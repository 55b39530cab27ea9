"""Job run log, stored as one small JSON Lines file per append and readable as a DataFrame."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from marketlens.sources import files


def summarize_error(error: Exception) -> str:
    """Return a one-line error summary, omitting the stack trace that Spark messages include."""
    first_line = str(error).partition("\n")[0]
    return f"{type(error).__name__}: {first_line}"


class RunLog:
    """Append-only log in ``folder`` whose schema is the ``columns`` DDL plus ``logged_at``."""

    def __init__(self, spark: SparkSession, folder: str, columns: str) -> None:
        self.spark = spark
        self.folder = folder
        self.columns = f"{columns}, logged_at timestamp"

    def append(self, records: Iterable[Mapping[str, object]]) -> None:
        """Append records without running a Spark job, so that a failing run can still be logged."""
        now = datetime.now(timezone.utc)
        lines = [
            json.dumps({**record, "logged_at": now.isoformat()}, default=str)
            for record in records
        ]
        file_name = f"{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}.json"
        files.create_text_file(
            self.spark, f"{self.folder}/{file_name}", "\n".join(lines) + "\n"
        )

    def read(self) -> DataFrame:
        """Read all logged records."""
        paths = [self.folder] if files.list_names(self.spark, self.folder) else []
        return self.spark.read.schema(self.columns).json(paths)
