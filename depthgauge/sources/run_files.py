"""Run folder listings: which run, base folder and read folder each file belongs to."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depthgauge.config import END_MARKER
from depthgauge.functions.text import ancestors, drop_trailing_slash

FASTQ_PASS = "/fastq_pass/"


def plain_path(column: str) -> Column:
    """A file's path as it is listed: without the scheme of local files and with encoded characters restored."""
    return F.url_decode(F.regexp_replace(F.regexp_replace(column, "^file:(//)?", ""), r"\+", "%2B"))


def list_files(spark: SparkSession, roots: list[str]) -> DataFrame:
    """Files on disk as (path, modified, length), reading no file contents; empty files are among them.

    Spark lists the folders.  It plans no task for an empty file, so these are found as the listed names that bring no row,
    and only they are looked up one by one.  Names that start with '_' or '.' are skipped, as Spark does.
    """
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(roots)
    full = found.select(F.regexp_replace("path", "^file:(//)?", "").alias("path"), F.col("modificationTime").alias("modified"), "length")
    names = spark.createDataFrame([(x,) for x in found.inputFiles()], "uri string").select("uri", plain_path("uri").alias("path"))
    # Looked up once: each lookup searches the class path.
    hadoop_path, uri, conf = spark._jvm.org.apache.hadoop.fs.Path, spark._jvm.java.net.URI, spark._jsc.hadoopConfiguration()
    empty = []
    for row in names.join(full, "path", "left_anti").toLocalIterator():
        path = hadoop_path(uri(row.uri))
        status = path.getFileSystem(conf).getFileStatus(path)
        empty.append((row.path, status.getModificationTime(), status.getLen()))
    rest = spark.createDataFrame(empty, "path string, ms long, length long")
    return full.unionByName(rest.select("path", F.timestamp_millis("ms").alias("modified"), "length"))


def run_ended(spark: SparkSession, root: str) -> bool:
    """Whether an end marker, empty or not, lies beside a fastq_pass folder at or below ``root``."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    folders = [hadoop.Path(root)]
    fs = folders[0].getFileSystem(spark._jsc.hadoopConfiguration())
    while folders:
        folder = folders.pop()
        inside = list(fs.listStatus(folder)) if fs.exists(folder) else []
        names = {s.getPath().getName(): s.isDirectory() for s in inside}
        if "fastq_pass" in names:  # a base folder: nothing below it holds another
            if any(re.search(END_MARKER, n) and not is_folder for n, is_folder in names.items()):
                return True
        else:
            folders += [s.getPath() for s in inside if s.isDirectory()]
    return False


def assign_runs(files: DataFrame, runs: DataFrame, path_col: str = "path") -> DataFrame:
    """Attach run_id to every file lying under a run's root folder.

    Each path is expanded into its ancestor folders and equi-joined with the
    run roots, which scales with files times path depth instead of files times
    runs as a prefix comparison would.
    """
    roots = runs.select("run_id", drop_trailing_slash(F.col("run_root")).alias("_root"))
    cand = files.withColumn("_root", F.explode(ancestors(F.col(path_col))))
    return cand.join(roots, "_root").drop("_root")


def scan_run_files(runs: DataFrame, files: DataFrame) -> DataFrame:
    """File catalog: run_id, path, base_dir, folder, length, modified.

    base_dir is the path before its first '/fastq_pass/' (null if none);
    folder is the path component right after fastq_pass when another follows.
    """
    cat = assign_runs(files, runs)
    p = F.col("path")
    under = p.contains(FASTQ_PASS)
    after = F.regexp_extract(p, "/fastq_pass/(.*)$", 1)
    return cat.select(
        "run_id", "path",
        F.when(under, F.substring_index(p, FASTQ_PASS, 1)).alias("base_dir"),
        F.when(under & after.contains("/"), F.substring_index(after, "/", 1)).alias("folder"),
        "length", "modified",
    )
