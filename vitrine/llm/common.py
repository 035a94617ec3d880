"""What the training-data jobs share: reading their tables and the words of a text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Words are runs of characters other than space, tab, line feed, vertical tab, form feed and carriage
# return. ``bytes.split()`` cuts UTF-8 text at just these characters.
WORD_GAP = r"[\x20\x09-\x0D]+"


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def tokenizer_file(folder_setting: str, name: str) -> str:
    """Path of a vocabulary file in the folder that an environment variable names."""
    import os

    return os.path.join(os.environ[folder_setting], name)
