"""Writers for the per-sample outputs.

Every writer replaces only the samples it writes; other samples are left as they are. Text
files are moved into place when complete, and tables use Spark's dynamic partition overwrite.
A retried task or job therefore never leaves a sample half written or written twice.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cpgfill import schemas

HEADER = "\t".join(schemas.RESULT_COLUMNS)
FILE_COLUMN = "file"


def sample_file_name(sample) -> F.Column:
    return F.concat(F.lit("imputed_"), sample, F.lit(".bed"))


def _text(c: str) -> F.Column:
    return F.coalesce(F.col(c).cast("string"), F.lit(""))


def write_sample_files(result: DataFrame, out: str, samples: list[str]) -> None:
    """Writes one tab-separated text file ``imputed_<sample>.bed`` per sample into ``out``.

    A file holds the header line, then the rows sorted by chromosome and position, nulls as
    empty fields. A sample without rows still gets its header. Each sample is written by one
    task; its rows are bounded by the sites of the genome and sorted on disk where memory is
    short. The files are written to a folder of their own first and moved into place once all
    are complete, so a file is either the earlier one or the new one, never a part.
    """
    spark = result.sparkSession
    lines = result.select(
        sample_file_name(F.col("source_sample")).alias(FILE_COLUMN), F.lit(1).alias("_k"),
        F.col("chr").alias("_chr"), F.col("start").alias("_pos"),
        F.concat_ws("\t", *[_text(c) for c in schemas.RESULT_COLUMNS]).alias("value"))
    headers = spark.createDataFrame([(s,) for s in samples], "source_sample string").select(
        sample_file_name(F.col("source_sample")).alias(FILE_COLUMN), F.lit(0).alias("_k"),
        F.lit("").alias("_chr"), F.lit(-1).cast("long").alias("_pos"), F.lit(HEADER).alias("value"))
    staging = f"{out}/_writing-{uuid.uuid4().hex}"
    (lines.unionByName(headers).repartition(FILE_COLUMN)
     .sortWithinPartitions(FILE_COLUMN, "_k", "_chr", "_pos").select("value", FILE_COLUMN)
     .write.option("maxRecordsPerFile", 0).partitionBy(FILE_COLUMN).text(staging))
    _publish(spark, staging, out)


def _publish(spark: SparkSession, staging: str, out: str) -> None:
    """Moves the one file of every ``file=<name>`` folder to ``out/<name>``, replacing an earlier one."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    source = hadoop.Path(staging)
    fs = source.getFileSystem(conf)
    target = fs.makeQualified(hadoop.Path(out))
    files = hadoop.FileContext.getFileContext(target.toUri(), conf)
    rename = getattr(hadoop, "Options$Rename")
    replace = spark.sparkContext._gateway.new_array(rename, 1)
    replace[0] = rename.OVERWRITE
    for written in fs.globStatus(hadoop.Path(source, f"{FILE_COLUMN}=*/part-*")):
        path = fs.makeQualified(written.getPath())
        name = unquote(path.getParent().getName().removeprefix(f"{FILE_COLUMN}="))
        files.rename(path, hadoop.Path(target, name), replace)
    fs.delete(source, True)


def read_sample_files(spark: SparkSession, out: str) -> DataFrame:
    """The lines written by :func:`write_sample_files`, with the file each belongs to."""
    # Spark gives the name as part of a URI, in which a plus sign stands for itself.
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    return spark.read.text(out).select(name.alias(FILE_COLUMN), "value")


ROW_FLAG = "_row"


def write_result_table(result: DataFrame, out: str, samples: list[str]) -> None:
    """Writes result rows as a Parquet table partitioned by sample, replacing exactly ``samples``.

    Each written sample also gets one marker row, so its partition is replaced even
    when its new result is empty; readers drop the markers. The rows of one chromosome go
    to one task, so a sample has at most one file per chromosome.
    """
    spark = result.sparkSession
    cols = [f.name for f in schemas.RESULT.fields]
    markers = spark.createDataFrame([(s,) for s in samples], "source_sample string").select(
        *[F.col(c) if c == "source_sample" else F.lit(None).cast(schemas.RESULT[c].dataType).alias(c)
          for c in cols], F.lit(False).alias(ROW_FLAG))
    rows = result.select(*cols, F.lit(True).alias(ROW_FLAG))
    (rows.unionByName(markers).repartition("source_sample", "chr").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("source_sample").parquet(out))


def read_result_table(spark: SparkSession, out: str) -> DataFrame:
    """A result table written by :func:`write_result_table`, partition column typed as text."""
    schema = T.StructType(list(schemas.RESULT.fields) + [T.StructField(ROW_FLAG, T.BooleanType())])
    return (spark.read.schema(schema).parquet(out).where(F.col(ROW_FLAG))
            .select(*[f.name for f in schemas.RESULT.fields]))
