"""Helpers for small files and directory listings on any Hadoop-compatible file system."""

import json
import math

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_child_numbers(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """Return the numeric suffixes of directory entries named ``<prefix>N``, in ascending order."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    suffixes = (name.removeprefix(prefix) for name in names if name.startswith(prefix))
    return sorted(int(suffix) for suffix in suffixes if suffix.isdigit())


def change_suffixes(
    spark: SparkSession, folder: str, old_suffix: str, new_suffix: str
) -> None:
    """Rename the files in a directory that end in ``old_suffix`` to end in ``new_suffix``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    for path in (status.getPath() for status in fs.listStatus(hadoop_path)):
        if (name := path.getName()).endswith(old_suffix):
            fs.rename(
                path,
                _resolve_hadoop_path(
                    spark, f"{folder}/{name.removesuffix(old_suffix)}{new_suffix}"
                )[1],
            )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 text file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 text file, creating parent directories as needed."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict | list:
    """Read a JSON document."""
    return json.loads(read_text(spark, path))


def write_json(spark: SparkSession, path: str, document: dict | list) -> None:
    """Write a JSON document, preserving nulls and replacing NaN and infinity with null."""
    write_text(
        spark,
        path,
        json.dumps(_non_finite_to_none(document), indent=2, ensure_ascii=False) + "\n",
    )


def _non_finite_to_none(value: object) -> object:
    if isinstance(value, dict):
        return {key: _non_finite_to_none(item) for key, item in value.items()}
    if isinstance(value, list | tuple):
        return [_non_finite_to_none(item) for item in value]
    return None if isinstance(value, float) and not math.isfinite(value) else value
