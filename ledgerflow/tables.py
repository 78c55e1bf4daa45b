"""Table access and scratch locations.

Tables are Parquet files named ``<root>/<table>.parquet``. Scratch output
always lives below the session's checkpoint folder, which on a cluster is a
shared file system, never a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

FACT_ROW_KEY = ["file", "line"]

# The eleven text fields of an exported fact file, as (column, header) pairs in file order.
FACT_CSV_FIELDS = [
    ("name", "Name"),
    ("dec", "Dec"),
    ("prec", "Prec"),
    ("lang", "Lang"),
    ("unit_ref", "unitRef"),
    ("context_ref", "contextRef"),
    ("entity_identifier", "EntityIdentifier"),
    ("start", "Start"),
    ("end_instant", "End_Instant"),
    ("value", "Value"),
    ("dimensions", "Dimensions"),
]

# The twelve text columns of a fact row, name through the spare trailing cell.
FACT_TEXT_COLUMNS = [c for c, _ in FACT_CSV_FIELDS] + ["overflow"]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None where nothing was written yet; other errors are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the session uses for checkpoints."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        try:
            folder = spark.sparkContext.getCheckpointDir()
        except Exception:
            folder = None
    if not folder:
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder; scratch tables are written below it"
        )
    return folder.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path below the checkpoint folder for one run."""
    return f"{checkpoint_root(spark)}/ledgerflow/{label}-{uuid.uuid4().hex}"


def local_path(uri: str) -> str:
    """A file-system path from a 'file:' URI, or the text unchanged."""
    if uri.startswith("file://"):
        return uri[len("file://"):]
    if uri.startswith("file:"):
        return uri[len("file:"):]
    return uri


def materialize(df: DataFrame, label: str, path: str | None = None) -> DataFrame:
    """Write ``df`` once as Parquet below the checkpoint folder and read it back.

    Cuts the lineage so several sinks share one computation (a document
    parse, say) and a lost executor re-reads the table instead of
    recomputing it. Unlike an RDD checkpoint, the plan runs only once.
    """
    path = path or scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def remove_scratch(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder this run created, through the cluster's file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hadoop_path, True)
