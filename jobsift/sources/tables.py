"""Input tables and their fixed schemas.

Every job reads a folder holding one Parquet table per name (``{root}/{name}.parquet``).
Schemas are declared so that a job never depends on inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "crawls": "crawl_id bigint, query string, daterange int, max_pages int, run_ts timestamp",
    "snapshots": (
        "crawl_id bigint, url string, fetched_at timestamp, status string, message string, "
        "solution struct<response: string>"
    ),
    "manifest": "crawl_id bigint, finished_at timestamp, pages int, status string",
    "headings": "heading string, kind string",
    "lexicon": "term string, canonical string, category string",
    "user_skills": "skill string",
    "tracker": (
        "row_no bigint, run_id string, apply boolean, posted_date string, company string, "
        "role string, city string, source string, send_via string, cv_version string, "
        "salary string, salary_expectation string, core_requirements string, "
        "requirements_gap string, note string, age string, url string, priority string"
    ),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table under its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def spread_if_small(df: DataFrame, path: str, *keys: str, split: int = 128 << 20) -> DataFrame:
    """Deal the rows read from ``path`` over all cores, by ``keys``, if its files are too small for that.

    A table with at least ``split`` bytes for each core is left as its files are.
    """
    spark = df.sparkSession
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    size = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(place).getLength()
    cores = spark.sparkContext.defaultParallelism
    return df.repartition(2 * cores, *keys) if size < cores * split else df


def only_known(df: DataFrame, keys: DataFrame, key: str, most: int = 1_000_000) -> DataFrame:
    """Leave out rows whose ``key`` is not in ``keys``, before anything costly is done with them.

    Beyond ``most`` keys, which would be too many to broadcast, all rows stay: the caller joins
    the keys in any case, and then with smaller rows.
    """
    return df.join(F.broadcast(keys.select(key)), key, "left_semi") if keys.limit(most + 1).count() <= most else df


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_table(spark: SparkSession, root: str, name: str, files_per_batch: int = 64) -> DataFrame:
    """Read one input table as a file stream.

    A table stored as a folder is watched as such: files a crawler adds to it arrive as
    new micro-batches, at most ``files_per_batch`` files each. A table stored as a single
    file is read through its parent folder, restricted to that file name.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", files_per_batch)
    if _is_dir(spark, path):
        return reader.parquet(path)
    folder, _, file_name = path.rpartition("/")
    return reader.option("pathGlobFilter", file_name).parquet(folder)
