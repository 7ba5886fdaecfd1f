"""Readers of the corpus tables, and the shared folder for intermediate tables."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.session import ensure_checkpoint_dir


def read_corpus_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One corpus table, a Parquet file or folder ``<base>/<name>.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder under the shared checkpoint folder and
    read it back.  The result is columnar, survives lost executors and is not
    computed again by the steps that use it."""
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def once(column: Column) -> Column:
    """``column``, computed once per row whatever later steps do with it.

    The optimiser copies the expression behind a column into filters and functions over
    arrays, where it can run again for every element.  It does not do so past a generator.
    """
    return F.explode_outer(F.array(column))


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer's vocabulary file in the folder TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
