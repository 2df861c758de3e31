"""Reading input tables and keeping intermediate results in the shared folder."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

import vitalflow

_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Sends this package to the executors, once for each Spark application, so that their
    Python workers can import it without an installation there."""
    context = spark.sparkContext
    if context.applicationId in _shipped:
        return
    root = os.path.dirname(vitalflow.__file__)
    path = os.path.join(tempfile.mkdtemp(prefix="vitalflow-"), "vitalflow.zip")  # Spark serves it from the driver
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as archive:
        for folder, _, names in os.walk(root):
            for name in names:
                if name.endswith(".py"):
                    module = os.path.join(folder, name)
                    archive.write(module, os.path.relpath(module, os.path.dirname(root)))
    context.addPyFile(path)
    _shipped.add(context.applicationId)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the folder ``data_dir``, for jobs that may run this package's Python code."""
    ship_package(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new path under ``spark.checkpoint.dir``, the folder that all executors reach."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir must name a folder that all executors share")
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet to the shared folder and read back.

    This cuts the lineage, survives the loss of executors, and gives the optimizer the
    table's true size, so that it broadcasts only what is small.
    """
    path = shared_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
