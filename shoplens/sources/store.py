"""Stored tables in layers, kept as versioned Parquet folders.

Layout: ``{root}/{layer}/{table}/version={tag}/``. Every write creates a new
version folder and readers take the newest version whose Spark job committed
(its ``_SUCCESS`` marker exists). A table is therefore never overwritten while
it is being read, an interrupted write leaves the previous version readable,
and a rerun can tell which tables a run already finished. Newest means committed
last, whatever the tags; only ``latest(before=...)`` needs tags that sort. Large tables
can be partitioned (for example by month) so that readers filtering on the
partition column skip the other folders.

Tables that grow by merges are kept in buckets of their key (``merge``). Rows lie
in ``{table}/files/{write}/store_bucket={n}/`` and a version is only a list of the
folders it consists of, so a merge writes the buckets that its batch touches and
takes the others over as they are. The list also holds the smallest and largest
values of chosen columns, which saves a scan for the next run's starting point.

Tables that many small loads feed are kept in layers (``extend``): a version holds
only its load's rows and names the versions below it, and readers take the newest row
of each key. A load then costs no more than its own rows, however large the table is.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.operators.dedupe import desc, keep_first
from shoplens.operators.incremental import sync_columns, upsert

_SUCCESS = "_SUCCESS"
_PREFIX = "version="
_BUCKET = "store_bucket"
_LAYER = "store_layer"
_CONTENTS = {"bucket", "folder", "rows", "low", "high", "schema"}


def _bucket(keys: list[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


def _newest_rows(rows: DataFrame, keys: list[str], by: str | None) -> DataFrame:
    """Of each key the row with the largest ``by``, then that of the highest layer."""
    return keep_first(rows, keys, [*([desc(by)] if by else []), desc(_LAYER)]).drop(_LAYER)


class TableStore:
    most_layers = 100  # a table with more is written as a whole by its next load

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None):
        """``buckets`` applies to merged tables that don't exist yet; by default there are as many as shuffle partitions."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))

    # -- paths and file-system metadata ------------------------------------
    def table_path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def _children(self, path: str) -> list[str]:
        fs, p = self._fs(path)
        if not fs.exists(p):
            return []
        return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())

    # -- versions -------------------------------------------------------------
    def versions(self, layer: str, name: str) -> list[str]:
        """Committed version folders in the order of their commits (one listing of all commit markers)."""
        fs, pattern = self._fs(f"{self.table_path(layer, name)}/{_PREFIX}*/{_SUCCESS}")
        found = fs.globStatus(pattern)
        if found is None:
            return []
        commits = sorted((st.getModificationTime(), str(st.getPath().getParent().getName())) for st in found)
        return [name[len(_PREFIX):] for _, name in commits]

    def before_run(self, layer: str, name: str, run: str) -> str | None:
        """Newest committed version that another run wrote."""
        tags = [v for v in self.versions(layer, name) if _run_of(v) != run]
        return tags[-1] if tags else None

    def latest(self, layer: str, name: str, before: str | None = None) -> str | None:
        """Newest committed version, optionally only among tags sorting before ``before``."""
        tags = [v for v in self.versions(layer, name) if before is None or _run_of(v) < before]
        return tags[-1] if tags else None

    def committed(self, layer: str, name: str, tag: str) -> bool:
        return any(_run_of(v) == tag for v in self.versions(layer, name))

    def read(self, layer: str, name: str, version: str | None = None,
             columns: list[str] | None = None) -> DataFrame | None:
        """The given or newest committed version; None when the table was never written.

        Partition columns come back last; ``columns`` restores a column order.
        """
        tag = version or self.latest(layer, name)
        if tag is None:
            return None
        layers = self._layers(layer, name, tag)
        if layers:
            df = self._read_layers(layer, name, layers)
            return df.select(*columns) if columns else df
        df = self.spark.read.parquet(f"{self.table_path(layer, name)}/{_PREFIX}{tag}")
        if _CONTENTS <= set(df.columns):
            df = self._read_buckets(layer, name, df.collect())
        return df.select(*columns) if columns else df

    def read_runs(self, layer: str, name: str, schema: T.StructType, last: str | None = None) -> DataFrame:
        """What all runs (up to ``last``) wrote, for tables to which every run adds its own rows; run ids must sort."""
        runs = {_run_of(v): v for v in self.versions(layer, name) if last is None or _run_of(v) <= _run_of(last)}
        folders = [f"{self.table_path(layer, name)}/{_PREFIX}{v}" for v in runs.values()]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def read_as_of_run(self, layer: str, name: str, run: str, columns: list[str] | None = None) -> DataFrame | None:
        """The version a run wrote, if it finished."""
        tags = [v for v in self.versions(layer, name) if _run_of(v) == run]
        return self.read(layer, name, tags[-1], columns) if tags else None

    def write(self, layer: str, name: str, df: DataFrame, tag: str | None = None,
              partition_by: list[str] | None = None) -> str:
        """Write ``df`` as a new version and return its tag.

        Without a tag the next counter is used. When a folder for the tag exists
        but never committed (a stopped run), the write goes to ``tag.N`` instead,
        so no earlier file is touched. Rows of one partition are brought together first,
        so that there are about as many files as partitions, not as many for every task.
        """
        base, final = self.table_path(layer, name), self._free_tag(layer, name, tag)
        writer = (df.hint("rebalance", *partition_by) if partition_by else df).write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{base}/{_PREFIX}{final}")
        return final

    def _free_tag(self, layer: str, name: str, tag: str | None) -> str:
        existing = [d[len(_PREFIX):] for d in self._children(self.table_path(layer, name)) if d.startswith(_PREFIX)]
        if tag is None:
            counters = [int(v) for v in existing if v.isdigit()]
            tag = f"{(max(counters) + 1) if counters else 1:010d}"
        final, attempt = tag, 0
        while final in existing:
            attempt += 1
            final = f"{tag}.{attempt}"
        return final

    # -- tables in layers --------------------------------------------------------
    def _layers(self, layer: str, name: str, version: str) -> dict | None:
        """The versions that a version in layers consists of, lowest first, with its keys, order and schema."""
        fs, path = self._fs(f"{self.table_path(layer, name)}/layers/{version}.json")
        if not fs.exists(path):
            return None
        stream = fs.open(path)
        try:
            return json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _layered_rows(self, layer: str, name: str, layers: dict) -> DataFrame:
        schema = T.StructType.fromJson(layers["schema"])
        folders = [f"{self.table_path(layer, name)}/{_PREFIX}{v}" for v in layers["versions"]]
        return self.spark.read.schema(T.StructType([*schema, T.StructField(_LAYER, T.IntegerType())])).parquet(*folders)

    def _read_layers(self, layer: str, name: str, layers: dict) -> DataFrame:
        rows = self._layered_rows(layer, name, layers)
        return rows.drop(_LAYER) if len(layers["versions"]) == 1 else _newest_rows(rows, layers["keys"], layers["by"])

    def top_layer(self, layer: str, name: str, version: str) -> int:
        """Number of the layer that a version in layers added, 0 if it was written as a whole."""
        return len(self._layers(layer, name, version)["versions"]) - 1

    def history(self, layer: str, name: str, version: str) -> DataFrame:
        """All rows in the layers of a version, with the layer that added each (``added_in``) and the one that replaced it.

        ``replaced_in`` is NULL for current rows. Only for tables in which a new row always replaces the one before.
        """
        layers = self._layers(layer, name, version)
        rows = self._layered_rows(layer, name, layers).withColumnRenamed(_LAYER, "added_in")
        return rows.withColumn("replaced_in", F.lead("added_in").over(Window.partitionBy(*layers["keys"]).orderBy("added_in")))

    def extend(self, layer: str, name: str, batch: DataFrame, keys: list[str], tag: str | None = None,
               base: str | None = None, by: str | None = None) -> str:
        """Merge ``batch``, with one row per key, into version ``base`` as a new version by writing the batch alone.

        Its rows replace those with their keys, with ``by`` unless the stored row has a later value there. Nothing is
        deleted. Where ``base`` isn't in layers of the same kind, or has too many, the new version is written as a whole.
        """
        final, schema = self._free_tag(layer, name, tag), batch.schema
        below = self._below(layer, name, base, keys, by, schema)
        if base and not below:
            stored = sync_columns(self.read(layer, name, base), batch).withColumn(_LAYER, F.lit(0))
            batch = _newest_rows(stored.unionByName(batch.withColumn(_LAYER, F.lit(1))), keys, by)
        self._list_layers(layer, name, [*below, final], keys, by, schema)
        batch.withColumn(_LAYER, F.lit(len(below))).write.parquet(f"{self.table_path(layer, name)}/{_PREFIX}{final}")
        return final

    def extend_in_turn(self, layer: str, name: str, batches: DataFrame, turn: str, tags: list[str], keys: list[str],
                       base: str | None = None, by: str | None = None) -> list[str]:
        """``extend`` with several batches one after the other, written by one job; returns the version of each.

        The column ``turn`` holds the tag of each row's batch; it isn't stored. Versions are committed in the order of
        ``tags`` once all rows are written.
        """
        done, schema = [], batches.drop(turn).schema
        while len(done) < len(tags):
            below = self._below(layer, name, base, keys, by, schema)
            if base and not below:  # begins with a whole version
                first = batches.where(F.col(turn) == tags[len(done)]).drop(turn)
                done.append(self.extend(layer, name, first, keys, tags[len(done)], base, by))
            else:
                some = tags[len(done) : len(done) + self.most_layers - len(below)]
                finals = self._write_each(layer, name, batches, turn, some, len(below))
                for i, final in enumerate(finals):
                    self._list_layers(layer, name, [*below, *finals[: i + 1]], keys, by, schema)
                    self._commit(layer, name, final)
                done += finals
            base = done[-1]
        return done

    def write_in_turn(self, layer: str, name: str, states: DataFrame, turn: str, tags: list[str], keys: list[str]) -> list[str]:
        """Write several states of a table as whole versions, one after the other, by one job (see ``extend_in_turn``)."""
        finals = self._write_each(layer, name, states, turn, tags)
        for final in finals:
            self._list_layers(layer, name, [final], keys, None, states.drop(turn).schema)
            self._commit(layer, name, final)
        return finals

    def _write_each(self, layer: str, name: str, rows: DataFrame, turn: str, tags: list[str], lowest: int | None = None) -> list[str]:
        """Write each row to the version of its tag, as layer 0 or in layers from ``lowest`` on, without committing them."""
        finals = [self._free_tag(layer, name, tag) for tag in tags]
        place = F.array_position(F.array(*map(F.lit, tags)), F.col(turn)).cast("int")
        rows = rows.withColumn(turn, place).where(F.col(turn) > 0)
        rows = rows.withColumn(_LAYER, F.lit(0) if lowest is None else F.col(turn) + (lowest - 1))
        rows = rows.withColumn(_PREFIX[:-1], F.element_at(F.array(*map(F.lit, finals)), F.col(turn))).drop(turn)
        rows.hint("rebalance", _PREFIX[:-1]).write.mode("append").partitionBy(_PREFIX[:-1]).parquet(self.table_path(layer, name))
        return finals

    def _commit(self, layer: str, name: str, version: str) -> None:
        fs, marker = self._fs(f"{self.table_path(layer, name)}/{_PREFIX}{version}/{_SUCCESS}")
        fs.create(marker, True).close()

    def _below(self, layer: str, name: str, base: str | None, keys: list[str], by: str | None, schema: T.StructType) -> list[str]:
        """The layers of ``base`` if another of this kind can lie on them."""
        before = self._layers(layer, name, base) if base else None
        fits = before and [before["keys"], before["by"], before["schema"]] == [keys, by, schema.jsonValue()]
        return before["versions"] if fits and len(before["versions"]) < self.most_layers else []

    def _list_layers(self, layer: str, name: str, versions: list[str], keys: list[str], by: str | None, schema: T.StructType) -> None:
        fs, path = self._fs(f"{self.table_path(layer, name)}/layers/{versions[-1]}.json")
        stream = fs.create(path, True)
        stream.write(json.dumps({"versions": versions, "keys": keys, "by": by, "schema": schema.jsonValue()}).encode())
        stream.close()

    # -- tables in buckets ------------------------------------------------------
    def _contents(self, layer: str, name: str, version: str) -> DataFrame | None:
        """One row per bucket: its folder (NULL while empty), rows, schema, ``low`` and ``high`` values. None for a plain version."""
        df = self.spark.read.parquet(f"{self.table_path(layer, name)}/{_PREFIX}{version}")
        return df if _CONTENTS <= set(df.columns) else None

    def _read_buckets(self, layer: str, name: str, contents: list) -> DataFrame:
        schema = T.StructType.fromJson(json.loads(contents[0]["schema"]))
        folders = [f"{self.table_path(layer, name)}/files/{r.folder}/{_BUCKET}={r.bucket}" for r in contents if r.folder]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def extremes(self, layer: str, name: str, version: str, side: str = "high") -> DataFrame:
        """Largest (or with ``side="low"`` smallest) values of the tracked columns, a row per bucket, without reading the table.

        A version written as a whole has no such list and is returned itself.
        """
        contents = self._contents(layer, name, version)
        return self.read(layer, name, version) if contents is None else contents.select(f"{side}.*")

    def sharing_buckets(self, layer: str, name: str, version: str, batch: DataFrame, keys: list[str]) -> DataFrame:
        """Stored rows in the buckets that the keys of ``batch`` fall into, the only ones that can hold these keys."""
        contents = self._contents(layer, name, version)
        if contents is None:
            return self.read(layer, name, version)
        contents = contents.collect()
        touched = {r[0] for r in batch.select(_bucket(keys, len(contents))).distinct().collect()}
        return self._read_buckets(layer, name, [r for r in contents if r.bucket in touched] or contents[:1])

    def merge(
        self,
        layer: str,
        name: str,
        batch: DataFrame,
        keys: list[str],
        tag: str | None = None,
        base: str | None = None,
        combine: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
        track: tuple[str, ...] = (),
    ) -> str:
        """Merge ``batch`` into version ``base`` as a new version, writing only the buckets it touches.

        Without ``base`` the new version holds the batch alone. ``combine`` gives the new rows of the touched
        buckets from their stored rows and the batch; by default rows of the batch replace those with their keys.
        ``track`` names columns whose extremes are kept. Stored columns follow the batch's schema. Until the list of
        folders is written, readers see the version before, so a stopped merge changes nothing.
        """
        path, write = self.table_path(layer, name), uuid.uuid4().hex
        before = self._contents(layer, name, base) if base else None
        contents = before.collect() if before is not None else []
        buckets, schema = len(contents) or self.buckets, batch.schema
        kinds = {f.name: f.dataType for f in T.StructType.fromJson(json.loads(contents[0]["schema"]))} if contents else {}
        retyped = any(kinds.get(f.name, f.dataType) != f.dataType for f in schema)
        every = not contents or retyped  # values of another type can't be taken over as they are
        batch = batch if every and not base else batch.persist()  # read once if nothing is stored
        try:
            touched = list(range(buckets)) if every else [r[0] for r in batch.select(_bucket(keys, buckets)).distinct().collect()]
            rows = batch
            stored = [r for r in contents if r.bucket in touched and r.folder]
            if stored or (base and before is None):
                current = self._read_buckets(layer, name, stored) if stored else self.read(layer, name, base)
                current = sync_columns(current, batch)
                rows = combine(current, batch) if combine else upsert(current, batch, keys)
            placed = rows.withColumn(_BUCKET, _bucket(keys, buckets))
            placed.repartition(buckets, _BUCKET).write.partitionBy(_BUCKET).parquet(f"{path}/files/{write}")
        finally:
            if base:
                batch.unpersist()
        extremes = [F.struct(F.lit(None).cast("int").alias("_"), *[f(c).alias(c) for c in track]) for f in (F.min, F.max)]
        new = self.spark.read.schema(T.StructType([*schema, T.StructField(_BUCKET, T.IntegerType())])).parquet(f"{path}/files/{write}")
        written = new.groupBy(F.col(_BUCKET).alias("bucket")).agg(
            F.lit(write).alias("folder"), F.count(F.lit(1)).alias("rows"), extremes[0].alias("low"), extremes[1].alias("high")
        )
        own = self.spark.range(buckets).select(F.col("id").cast("int").alias("bucket")).where(F.col("bucket").isin(touched))
        listed = own.join(written, "bucket", "left").withColumn("schema", F.lit(schema.json()))
        if before is not None:
            listed = before.where(~F.col("bucket").isin(touched)).withColumn("schema", F.lit(schema.json())).unionByName(listed)
        final = self._free_tag(layer, name, tag)
        listed.coalesce(1).write.parquet(f"{path}/{_PREFIX}{final}")
        return final


def _run_of(version: str) -> str:
    return version.split(".", 1)[0]
