"""Lines of named members of zip archives, and '::'-delimited text parsing.

A folder of archives is read with the ``binaryFile`` source: one row per
archive, so archives are opened in parallel (each must stay under the 2 GB
limit of a binary value).  Member lines are streamed out of each archive in
Arrow batches by ``mapInPandas``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_SCHEMA = "archive string, member string, line_no bigint, line string"


def _member_lines(member: str, batch_lines: int):
    import io
    import zipfile

    import pandas as pd

    def run(batches):
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                with zipfile.ZipFile(io.BytesIO(content)) as zf:
                    names = [n for n in zf.namelist() if n == member or n.endswith("/" + member)]
                    for name in names:
                        with zf.open(name) as fh:
                            buf, no = [], 0
                            for raw in io.TextIOWrapper(fh, encoding="utf-8", newline=""):
                                no += 1
                                buf.append((path, name, no, raw.rstrip("\n").rstrip("\r")))
                                if len(buf) >= batch_lines:
                                    yield pd.DataFrame(buf, columns=["archive", "member", "line_no", "line"])
                                    buf = []
                            if buf:
                                yield pd.DataFrame(buf, columns=["archive", "member", "line_no", "line"])

    return run


def read_zip_members(spark: SparkSession, folder: str, member: str, batch_lines: int = 50_000) -> DataFrame:
    """(archive, member, line_no, line) for every line of ``member`` in every ``*.zip`` of ``folder``."""
    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(folder).select("path", "content")
    return archives.mapInPandas(_member_lines(member, batch_lines), LINE_SCHEMA)


def parse_rating_text(lines: DataFrame, col: str = "line") -> DataFrame:
    """'user::movie::rating::ts' lines as typed columns; malformed numbers become null."""
    parts = F.split(F.col(col), "::")
    return lines.select(
        F.get(parts, 0).try_cast("bigint").alias("user_id"),
        F.get(parts, 1).try_cast("bigint").alias("movie_id"),
        F.get(parts, 2).try_cast("double").alias("rating"),
        F.get(parts, 3).try_cast("bigint").alias("ts"),
    )


def parse_item_text(lines: DataFrame, col: str = "line") -> DataFrame:
    """'movie::title::genres' lines split into exactly three fields.

    Extra delimiters stay in the last field and missing fields are ''.
    """
    parts = F.split(F.col(col), "::", 3)
    return lines.select(
        F.get(parts, 0).try_cast("bigint").alias("movie_id"),
        F.coalesce(F.get(parts, 1), F.lit("")).alias("title"),
        F.coalesce(F.get(parts, 2), F.lit("")).alias("genres"),
    )


def read_text_ratings(spark: SparkSession, path: str) -> DataFrame:
    """A headerless '::'-delimited ratings text file or folder."""
    return parse_rating_text(spark.read.text(path).withColumnRenamed("value", "line"))


def read_text_items(spark: SparkSession, path: str) -> DataFrame:
    """A headerless '::'-delimited catalogue text file or folder."""
    return parse_item_text(spark.read.text(path).withColumnRenamed("value", "line"))
