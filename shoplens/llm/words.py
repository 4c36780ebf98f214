"""Small helpers that the text operators share."""

from __future__ import annotations

import ctypes
import gc
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shoplens.session import work_root


class Memo(dict):
    """Remembers ``make(word)`` for words seen before; it forgets everything when it is full.

    Running text repeats most of its words, so looking words up in C costs far
    less than computing them again. The limit bounds a worker's memory.
    """

    def __init__(self, make: Callable, limit: int = 250_000):
        super().__init__()
        self.make, self.limit = make, limit

    def __missing__(self, word):
        value = self.make(word)
        if len(word) <= 64:
            if len(self) >= self.limit:
                self.clear()
            self[word] = value
        return value


def _letters_by_byte() -> dict[int, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others as the letters from U+0100 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: b for b in shown} | {b: 256 + i for i, b in enumerate(hidden)}


_LETTERS = _letters_by_byte()


def byte_letters(text: str) -> str:
    """The UTF-8 bytes of a text as the letters that byte-level vocabularies are written in."""
    return text.encode().decode("latin-1").translate(_LETTERS)


def bare(word: str) -> str:
    """Lower case, without the punctuation around a word."""
    word = word.lower()
    if word.isalnum():
        return word
    word = word.strip(".,;:!?#*$%&|()-\"'")  # the usual marks at once, others one by one
    start, end = 0, len(word)
    while start < end and not word[start].isalnum():
        start += 1
    while end > start and not word[end - 1].isalnum():
        end -= 1
    return word[start:end]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def small_batches(spark: SparkSession) -> None:
    """Hand rows to Python workers at most 4 MB at a time.

    By default a batch holds up to 10,000 rows, which for long texts is tens of megabytes, several
    times over in the worker and in the executor beside it.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def release_memory() -> None:
    """Give freed memory back to the system, where the C library can; after many small arrays a process would keep most of it."""
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and go on from there.

    Later jobs read the written rows, so costly steps run once and a lost
    executor costs no more than its own tasks.
    """
    work_root(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet beside the checkpoints, for large steps that end in fewer rows.

    Unlike a checkpoint the new table keeps no hold on the steps before it, so once
    the driver's memory is cleaned, which is asked for here, Spark deletes their
    shuffle files. The table stays until the checkpoint folder is cleared.
    """
    spark, path = df.sparkSession, f"{work_root(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    del df
    for _ in range(2):
        gc.collect()
        spark.sparkContext._jvm.System.gc()
        time.sleep(0.5)
    return spark.read.parquet(path)
