"""Reading release datasets in place.

A dataset is either a single Parquet file ``<root>/<name>.parquet`` or a
folder ``<root>/<name>/`` of Parquet files, possibly split into Hive-style
``key=value`` folders (evidence is split by ``sourceId``).  Reads keep the
declared file types, merge drifting file schemas by name, and leave column
pruning and filter pushdown to the Parquet scan.
"""

from __future__ import annotations

import re
from functools import reduce
from urllib.parse import unquote, urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DATASETS = ("targets", "diseases", "evidence", "associations", "interactions")
# The datasets that the staging models read; a release lacking one cannot be built.
MODELLED_DATASETS = ("targets", "diseases", "evidence", "associations")


def dataset_path(spark: SparkSession, root: str, name: str) -> str:
    """Location of a dataset under ``root``: the single file if present, else the folder."""
    single = f"{root.rstrip('/')}/{name}.parquet"
    return single if path_exists(spark, single) else f"{root.rstrip('/')}/{name}"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    """True if ``path`` is a file, False if it is a folder or missing."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def scan_flat(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read all Parquet files of one dataset, merging file schemas by name.

    A single-file dataset has one schema, so only folders pay for the schema
    merge (a Spark job that reads every file footer).
    """
    path = dataset_path(spark, root, name)
    return _reader(spark, path).parquet(path)


def _reader(spark: SparkSession, path: str):
    reader = spark.read
    if not path.endswith(".parquet"):
        reader = reader.option("mergeSchema", "true")
    return reader


def scan_partitioned(spark: SparkSession, root: str, name: str = "evidence",
                     partition_column: str = "sourceId") -> DataFrame:
    """Read a dataset split into ``<partition_column>=<value>`` folders as one table.

    The folder value stays text.  When the folders' files disagree on a column
    type, each folder is read on its own and the parts are unioned by name.
    Nested fields are matched by name as well; only values whose types really
    conflict become text.
    """
    path = dataset_path(spark, root, name)
    reader = _reader(spark, path)
    if not path.endswith(".parquet"):
        reader = reader.option("basePath", path)
    previous = spark.conf.get("spark.sql.sources.partitionColumnTypeInference.enabled")
    spark.conf.set("spark.sql.sources.partitionColumnTypeInference.enabled", "false")
    try:
        df = reader.parquet(path)
        df.schema  # resolve now so that a merge conflict surfaces here
        return df
    except Exception as err:  # schema merging fails as an analysis or a job error
        if "merg" not in str(err).lower():
            raise
        return _union_folders(spark, path, partition_column)
    finally:
        spark.conf.set("spark.sql.sources.partitionColumnTypeInference.enabled", previous)


def _union_folders(spark: SparkSession, path: str, partition_column: str) -> DataFrame:
    folders = sorted({m.group(0) for p in list_files(spark, path, r".*\.parquet")
                      for m in [re.search(rf"{re.escape(partition_column)}=[^/]+", p)] if m})
    parts = [spark.read.option("basePath", path).option("mergeSchema", "true").parquet(f"{path}/{f}")
             for f in folders]
    shared = reduce(common_type, [part.schema for part in parts])
    return reduce(DataFrame.unionByName, [
        part.select([fitted(F.col(f"`{f.name}`"), part.schema[f.name].dataType, f.dataType).alias(f.name) if f.name in part.columns
                     else F.lit(None).cast(f.dataType).alias(f.name) for f in shared.fields]) for part in parts])


def common_type(a: T.DataType, b: T.DataType) -> T.DataType:
    """The type that holds values of both: fields of structs are matched by name, and only what really conflicts becomes text."""
    if a.simpleString() == b.simpleString():
        return a
    if isinstance(a, T.StructType) and isinstance(b, T.StructType):
        others = {f.name: f.dataType for f in b.fields}
        fields = [(f.name, common_type(f.dataType, others.pop(f.name, f.dataType))) for f in a.fields]
        return T.StructType([T.StructField(name, dtype) for name, dtype in [*fields, *others.items()]])
    if isinstance(a, T.ArrayType) or isinstance(b, T.ArrayType):  # a bare value is a list of one
        return T.ArrayType(common_type(*(t.elementType if isinstance(t, T.ArrayType) else t for t in (a, b))))
    if isinstance(a, T.IntegralType) and isinstance(b, T.IntegralType):
        return T.LongType()
    if isinstance(a, T.FractionalType) and isinstance(b, T.FractionalType):
        return T.DoubleType()
    return T.StringType()


def fitted(value: Column, found: T.DataType, wanted: T.DataType) -> Column:
    """``value`` of type ``found`` as the common type ``wanted``."""
    if found.simpleString() == wanted.simpleString():
        return value
    if isinstance(wanted, T.StructType):
        types = {f.name: f.dataType for f in found.fields}
        fields = [fitted(value[f.name], types[f.name], f.dataType) if f.name in types else F.lit(None).cast(f.dataType)
                  for f in wanted.fields]
        return F.when(value.isNotNull(), F.struct(*[c.alias(f.name) for c, f in zip(fields, wanted.fields, strict=True)]))
    if isinstance(wanted, T.ArrayType):
        if isinstance(found, T.ArrayType):
            return F.transform(value, lambda element: fitted(element, found.elementType, wanted.elementType))
        return F.when(value.isNotNull(), F.array(fitted(value, found, wanted.elementType)))
    return F.to_json(value) if isinstance(found, (T.StructType, T.MapType)) else value.cast(wanted)


def list_files(spark: SparkSession, root: str, pattern: str = r".*\.parquet") -> list[str]:
    """Paths of the files under ``root`` whose relative path matches ``pattern`` in full.

    The listing runs as a Spark job over file metadata only (no file content is
    read); only the matching path names come back to the driver, as any file
    scan's file index does.
    """
    listing = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
               .load(root).select("path"))
    base = _plain_path(root).rstrip("/") + "/"
    regex = re.compile(rf"(?:{pattern})\Z")
    out = []
    for row in listing.toLocalIterator():
        plain = _plain_path(row.path)
        rel = plain[len(base):] if plain.startswith(base) else plain
        if regex.match(rel):
            out.append(row.path)
    return sorted(out)


def empty_files(spark: SparkSession, root: str, pattern: str = r".*\.parquet") -> list[str]:
    """Zero-byte files under ``root`` whose relative path matches ``pattern`` (absent from ``list_files``)."""
    jvm = spark.sparkContext._jvm
    hroot = jvm.org.apache.hadoop.fs.Path(root)
    fs = hroot.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    base = _plain_path(root).rstrip("/") + "/"
    regex = re.compile(rf"(?:{pattern})\Z")
    out = []
    it = fs.listFiles(hroot, True)
    while it.hasNext():
        status = it.next()
        if status.getLen() != 0:
            continue
        plain = _plain_path(status.getPath().toString())
        rel = plain[len(base):] if plain.startswith(base) else plain
        if regex.match(rel) and not any(part.startswith(("_", ".")) for part in rel.split("/")):
            out.append(status.getPath().toString())
    return sorted(out)


def _plain_path(path: str) -> str:
    parsed = urlparse(path)
    return unquote(parsed.path) if parsed.scheme in ("file", "") else unquote(path)


def scan_pattern(spark: SparkSession, root: str, pattern: str = r".*\.parquet",
                 base_path: str | None = None) -> DataFrame:
    """Read only the Parquet files under ``root`` whose relative path matches ``pattern``.

    The pattern must match the whole relative path.  Hive-style folder values
    between ``base_path`` (default ``root``) and each file become columns.
    """
    paths = list_files(spark, root, pattern)
    if not paths:
        raise FileNotFoundError(f"no file under {root} matches {pattern}")
    return (spark.read.option("basePath", base_path or root).option("mergeSchema", "true")
            .parquet(*paths))
