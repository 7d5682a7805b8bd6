"""Read the landing folder, which receives the nightly gzipped JSON Lines exports.

An *export file* is ``ym=YYYYMM/ymd=YYYYMMDD/COLLECTION.json.gz``; any other file is unrecognized.
Gzip is not splittable, so a large export should be a folder of that name with many ``part-*.gz``
files.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.fields import is_blank
from tillhouse.schemas import COLLECTIONS
from tillhouse.sources.filesystem import FileSystem, count_lines, escape_glob
from tillhouse.sources.scratch import create_local_df
from tillhouse.sources.splits import repartition_if_needed

# Capture groups: month, day and collection.
_EXPORT_PATH = (
    rf"ym=([0-9]{{6}})/ymd=(\1[0-9]{{2}})/({'|'.join(COLLECTIONS)})\.json\.gz"
)
# File names that Spark's readers skip, even when they are requested explicitly.
_HIDDEN_NAME = re.compile(r"[_.].*|.*\._COPYING_", re.DOTALL)


def day_folder(day: date) -> str:
    ymd = day.isoformat().replace("-", "")
    return f"ym={ymd[:6]}/ymd={ymd}"


def export_path(collection_name: str, day: date) -> str:
    """Return the path of a collection's export for ``day``, relative to the landing folder."""
    return f"{day_folder(day)}/{collection_name}.json.gz"


def with_export_columns(df: DataFrame) -> DataFrame:
    """Add ``load_date`` and ``collection_name`` parsed from ``file_path``; null for non-exports."""
    pattern = rf"^{_EXPORT_PATH}\z"
    load_date = F.try_to_date(F.regexp_extract("file_path", pattern, 2), "yyyyMMdd")
    collection_name = F.when(
        load_date.isNotNull(), F.regexp_extract("file_path", pattern, 3)
    )
    return df.withColumns({"collection_name": collection_name, "load_date": load_date})


class LandingFolder:
    """Reader for the landing folder at ``root``, which may be any URI the executors can access."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._files = FileSystem(spark, root)
        self.root = self._files.qualify(root)

    def days(self) -> list[date]:
        """Return the sorted dates that have an export file, without listing each day's folder."""
        months = [
            name for name in self._files.names(self.root) if name.startswith("ym=")
        ]
        folders = (
            name
            for month in months
            for name in self._files.names(f"{self.root}/{month}")
        )
        days = {_try_parse_date(name.removeprefix("ymd=")) for name in folders} - {None}
        return sorted(
            day for day in days if any(self.has_export(c, day) for c in COLLECTIONS)
        )

    def has_export(self, collection_name: str, day: date) -> bool:
        return self._files.exists(f"{self.root}/{export_path(collection_name, day)}")

    def read_export(self, collection_name: str, day: date) -> DataFrame:
        """Read the non-blank lines of one export file into a ``line_text`` column."""
        path = f"{self.root}/{export_path(collection_name, day)}"
        lines = self.spark.read.text(escape_glob(path), lineSep="\n")
        lines = repartition_if_needed(
            lines, self._files.size(path), splits=len(lines.inputFiles())
        )
        return lines.toDF("line_text").filter(~is_blank("line_text"))

    def stream_exports(self, max_files_per_batch: int | None = None) -> DataFrame:
        """Stream the non-blank lines of all export files, each with its source file path.

        The path filter is applied at the file level, so unrecognized files are never opened.
        """
        reader = self.spark.readStream.options(
            maxFileAge="36500d", recursiveFileLookup=True
        )
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        lines = reader.text(escape_glob(self.root), lineSep="\n").select(
            F.substring_index(self._piece_path(), "/", 3).alias("file_path"),
            F.col("value").alias("line_text"),
        )
        return (
            with_export_columns(lines)
            .dropna(subset="load_date")
            .filter(~is_blank("line_text"))
        )

    def inventory(self, day: date | None = None) -> DataFrame:
        """List each file's line count, size and whether it is an export, optionally for one day.

        The folders are walked directly because Spark's file listing would skip hidden files.
        """
        listing = list(self._walk(day_folder(day) if day else ""))
        schema = "file_path string, size_bytes bigint, is_hidden boolean"
        files_df = create_local_df(self.spark, listing, schema)

        visible = [
            escape_glob(f"{self.root}/{path}")
            for path, _, hidden in listing
            if not hidden
        ]
        lines = self.spark.read.text(visible, lineSep="\n", recursiveFileLookup=True)
        part_counts = lines.groupBy(F.col("_metadata.file_path").alias("uri")).count()
        # Attribute each count to both the file and its parent; exactly one is in the listing.
        part_path = self._piece_path("uri")
        join_keys = F.array_distinct(
            F.array(part_path, F.regexp_replace(part_path, r"/[^/]*\z", ""))
        )
        counts = part_counts.select(F.explode(join_keys).alias("file_path"), "count")
        counts = counts.groupBy("file_path").agg(F.sum("count").alias("line_count"))
        if len(visible) < len(listing):
            uri_col = F.concat(F.lit(f"{self.root}/"), "file_path")
            hidden_counts = files_df.filter("is_hidden").select(
                "file_path", count_lines(uri_col)
            )
            counts = counts.union(hidden_counts)

        return with_export_columns(
            files_df.join(counts, "file_path", "left")
        ).selectExpr(
            "file_path",
            "load_date IS NOT NULL AS is_export",
            "collection_name",
            "load_date",
            "coalesce(line_count, 0) AS line_count",
            "size_bytes",
        )

    def _piece_path(self, uri_col: str = "_metadata.file_path") -> Column:
        """Convert the URI that Spark reports for a physical file to a path relative to the root."""
        decoded_uri = F.url_decode(F.replace(uri_col, F.lit("+"), F.lit("%2B")))
        return F.substr(decoded_uri, F.lit(len(self.root) + 2))

    def _walk(self, folder: str) -> Iterator[tuple[str, int, bool]]:
        """Recursively yield each file's relative path, size and whether it is hidden from Spark.

        A folder of part files is treated as a single file.
        """
        entries = self._files.entries(f"{self.root}/{folder}")
        visible = {
            name: size
            for name, size in entries.items()
            if not _HIDDEN_NAME.fullmatch(name)
        }
        parts = [
            name
            for name in visible
            if name.startswith("part-") and visible[name] is not None
        ]
        if folder.endswith(".gz") or (folder and parts and len(parts) == len(visible)):
            yield folder, self._files.size(f"{self.root}/{folder}"), False
            return
        for name, size in entries.items():
            path = f"{folder}/{name}".removeprefix("/")
            yield from (
                self._walk(path)
                if size is None
                else [(path, size, name not in visible)]
            )


def _try_parse_date(ymd: str) -> date | None:
    try:
        return date.fromisoformat(ymd)
    except ValueError:
        return None
