"""What Python workers hold at once."""

from __future__ import annotations

import re
import tempfile
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shoplens.llm import decontaminate, packing, simhash, substrings, toxicity


class _LeavesAFile:
    """Leaves a file in a folder whenever it is loaded."""

    def __init__(self, folder: Path):
        self.folder = str(folder)

    def __reduce__(self):
        return tempfile.mkstemp, ("", "loaded", self.folder)


def test_examples_are_loaded_once_for_all_tasks_of_a_worker(spark, tmp_path):
    near = toxicity.Neighbours({}, np.array([]), [], [], [])
    near.seen = _LeavesAFile(tmp_path)
    docs = spark.range(0, 100, 1, 100).select(F.col("id").cast("string").alias("text"))
    assert len(docs.select(toxicity.toxicity("text", near).getField("score").alias("s")).where("s < 0.5").collect()) == 100
    assert 1 <= len([*tmp_path.iterdir()]) < 50


def _held_mb() -> int:
    return int(re.search(r"VmRSS:\s+(\d+)", Path("/proc/self/status").read_text())[1]) // 1024


def test_freed_arrays_go_back_to_the_system(spark):
    near = toxicity.Neighbours({}, np.array([]), [], [], [])
    arrays = [np.ones(500) for _ in range(50_000)]
    last = arrays[-1]  # stays behind the others
    del arrays
    before = _held_mb()
    toxicity.toxicity("text", near)
    assert _held_mb() < before - 100 and last.all()


@pytest.mark.parametrize("step", ["toxicity", "near duplicates", "repeated passages", "benchmark", "tokens"])
def test_long_texts_come_in_small_batches(spark, vocabularies, step):
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    docs = spark.createDataFrame([(1, "a few words", 0), (2, "some other words", 1)], "doc_id long, text string, toxic int")
    {
        "toxicity": lambda: toxicity.fit_neighbours(docs, docs, "toxic"),
        "near duplicates": lambda: simhash.near_duplicates(docs),
        "repeated passages": lambda: substrings.remove_repeats(docs),
        "benchmark": lambda: decontaminate.leaked_items("text", docs, id_col="doc_id"),
        "tokens": lambda: packing.token_pieces(docs, str(vocabularies / "word_bpe_49k.json")),
    }[step]()

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], names=["n"])

    long = spark.range(0, 3000, 1, 1).select(F.repeat(F.lit("x"), 5000).alias("text"))
    found = [r.n for r in long.mapInArrow(sizes, "n long").collect()]
    assert sum(found) >= 15_000_000 and max(found) < 5_000_000
