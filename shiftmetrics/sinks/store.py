"""A folder of Parquet tables that jobs replace or append to safely.

Layout of a table ``name`` under ``root``::

    root/name/v=3/load=0/part-*.parquet      # version 3, first load
    root/name/v=3/load=ab12/part-*.parquet   # a later append into version 3
    root/name/v=3/_COMMITTED                  # version 3 is complete

* Replacing a table writes a new version beside the old one and marks it
  committed last, so readers keep seeing the old content, intact, until the
  new one is complete. A stopped rewrite leaves an uncommitted version that is
  ignored and overwritten by the rerun.
* Appending writes one ``load=<id>`` folder. A load counts only once Spark's
  commit has written its ``_SUCCESS`` marker, so every load is all or nothing,
  and the same id written again replaces a stopped attempt instead of adding
  rows twice.
* A table absent from ``root`` may be read from a ``fallback`` folder of landed
  tables. Replacing it writes a version of its own; appending to it records
  the landed table as the version's base (its path stands in ``_COMMITTED``)
  instead of copying it, so the first append costs only the new rows.
* ``together`` changes several tables at once: what is written inside carries the name of
  the change (``load=ab12@<change>``) and counts only once the file
  ``root/_changes/<change>`` exists. Each attempt has a name of its own, so
  what a stopped one left behind never counts.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftmetrics.sources.tables import empty_table, read_table, schema_of, table_path

_VERSION = re.compile(r"^v=(\d+)$")
_COMMITTED = "_COMMITTED"
_CHANGES = "_changes"


class TableStore:
    def __init__(self, spark: SparkSession, root: str, fallback: str | None = None, change: str | None = None):
        self.spark = spark
        self.change = change
        self.root = root.rstrip("/")
        self.fallback = fallback
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration())

    # -- file system helpers -------------------------------------------------
    def _exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._Path(path)))

    def _list(self, path: str) -> list[str]:
        if not self._exists(path):
            return []
        return sorted(s.getPath().getName() for s in self._fs.listStatus(self._Path(path)))

    def _touch(self, path: str, text: str = "") -> None:
        out = self._fs.create(self._Path(path), True)
        if text:
            out.write(bytearray(text.encode("utf-8")))
        out.close()

    def _read_text(self, path: str) -> str:
        stream = self._fs.open(self._Path(path))
        reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
            self.spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        try:
            return reader.readLine() or ""
        finally:
            reader.close()

    # -- changes of several tables -------------------------------------------
    @contextmanager
    def together(self) -> Iterator[TableStore]:
        """A store whose writes, to any table, all start to count when the block ends without an error.

        Inside the block, it reads what it has written.
        """
        inside = TableStore(self.spark, self.root, self.fallback, self.change or uuid.uuid4().hex)
        yield inside
        if not self.change:
            self._touch(f"{self.root}/{_CHANGES}/{inside.change}")

    def _counts(self, name: str) -> bool:
        """Whether a load or marker belongs to no change, to a finished one, or to this store's own."""
        change = name.partition("@")[2]
        return not change or change == self.change or self._exists(f"{self.root}/{_CHANGES}/{change}")

    def _own(self, name: str) -> str:
        return f"{name}@{self.change}" if self.change else name

    # -- versions ------------------------------------------------------------
    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _marker(self, name: str, version: int | str) -> str | None:
        """The file that makes a version count, if it does."""
        folder = f"{self.table_dir(name)}/v={version}"
        found = [f for f in self._list(folder) if f.partition("@")[0] == _COMMITTED and self._counts(f)]
        return f"{folder}/{found[0]}" if found else None

    def versions(self, name: str) -> list[int]:
        """Committed versions of ``name``, oldest first."""
        out = []
        for d in self._list(self.table_dir(name)):
            m = _VERSION.match(d)
            if m and self._marker(name, m.group(1)):
                out.append(int(m.group(1)))
        return sorted(out)

    def current_version(self, name: str) -> int | None:
        v = self.versions(name)
        return v[-1] if v else None

    def _next_version(self, name: str) -> int:
        if self.change:
            # Never a number that a stopped rewrite left loads under.
            taken = [int(m.group(1)) for m in map(_VERSION.match, self._list(self.table_dir(name))) if m]
            return max(taken, default=0) + 1
        # A stopped rewrite left an uncommitted folder at this number; it is overwritten.
        return (self.current_version(name) or 0) + 1

    def _load_paths(self, name: str, version: int) -> list[str]:
        vdir = f"{self.table_dir(name)}/v={version}"
        return [f"{vdir}/{d}" for d in self._list(vdir)
                if d.startswith("load=") and self._counts(d) and self._exists(f"{vdir}/{d}/_SUCCESS")]

    def loads(self, name: str) -> list[str]:
        """Ids of the complete loads that make up the current version of ``name``."""
        version = self.current_version(name)
        if version is None:
            return []
        return [p.rsplit("/load=", 1)[1].partition("@")[0] for p in self._load_paths(name, version)]

    # -- reads ---------------------------------------------------------------
    def exists(self, name: str) -> bool:
        if self.current_version(name) is not None:
            return True
        return self.fallback is not None and self._fallback_exists(name)

    def _fallback_exists(self, name: str) -> bool:
        fb = self.fallback.rstrip("/")
        return self._exists(f"{fb}/{name}") or self._exists(f"{fb}/{name}.parquet")

    def read(self, name: str) -> DataFrame:
        """Current content of ``name``; an empty typed table if it has none."""
        base, paths = self._sources(name)
        out = read_table(self.spark, base, name) if base else None
        if paths:
            loaded = self.spark.read.schema(schema_of(name)).parquet(*paths)
            out = loaded if out is None else out.unionByName(loaded)
        return empty_table(self.spark, name) if out is None else out

    def _sources(self, name: str) -> tuple[str, list[str]]:
        """The folder of landed tables that ``name`` builds on, if any, and the paths of its loads."""
        version = self.current_version(name)
        if version is not None:
            return self._read_text(self._marker(name, version)), self._load_paths(name, version)
        return self.fallback if self.fallback is not None and self._fallback_exists(name) else "", []

    def parts(self, name: str) -> dict[str, str]:
        """What makes up ``name`` now: a lasting id for every load, and for the landed table in its present state, with paths.

        Equal ids stand for equal rows, so figures derived from a part may be kept under its id.
        """
        base, paths = self._sources(name)
        found = {p.removeprefix(f"{self.root}/"): p for p in paths}
        if base:
            path = table_path(self.spark, base, name)
            files = sorted(f"{s.getPath().getName()} {s.getLen()} {s.getModificationTime()}" for s in self._fs.listStatus(self._Path(path)))
            found["landed-" + hashlib.md5("\n".join([path, *files]).encode()).hexdigest()] = path
        return found

    def read_parts(self, name: str, parts: dict[str, str]) -> DataFrame:
        """The rows of some ``parts`` of ``name``, each with the id of its ``part``."""
        landed = [p for p in parts if p.startswith("landed-")]
        loads = [p for p in parts if not p.startswith("landed-")]
        out = empty_table(self.spark, name).withColumn("part", F.lit(""))
        read = self.spark.read.schema(schema_of(name))
        for part in landed:
            out = out.unionByName(read.parquet(parts[part]).withColumn("part", F.lit(part)))
        if len(loads) == 1:
            out = out.unionByName(read.parquet(parts[loads[0]]).withColumn("part", F.lit(loads[0])))
        elif loads:
            own = F.regexp_extract(F.url_decode("_metadata.file_path"), r"([^/]+/v=\d+/load=[^/]+)/[^/]+$", 1)
            out = out.unionByName(read.parquet(*[parts[p] for p in loads]).withColumn("part", own))
        return out

    # -- writes --------------------------------------------------------------
    def _write_load(self, df: DataFrame, name: str, version: int, load_id: str) -> None:
        path = f"{self.table_dir(name)}/v={version}/load={self._own(load_id)}"
        df.select(*schema_of(name).fieldNames()).write.mode("overwrite").parquet(path)

    def create_if_missing(self, name: str) -> bool:
        """Create an empty committed table when neither the store nor the fallback has it."""
        if self.exists(name):
            return False
        self.replace(name, empty_table(self.spark, name))
        return True

    def replace(self, name: str, df: DataFrame, sort_by: list[str] | None = None) -> int:
        """Write ``df`` as the new content of ``name``; returns the committed version.

        The previous version stays readable until the new one is committed.
        ``sort_by`` orders rows inside files, tightening Parquet min/max
        statistics for range filters.
        """
        version = self._next_version(name)
        if sort_by:
            df = df.sortWithinPartitions(*sort_by)
        self._write_load(df, name, version, "0")
        self._touch(f"{self.table_dir(name)}/v={version}/{self._own(_COMMITTED)}")
        return version

    def append(self, name: str, df: DataFrame, load_id: str | None = None) -> str:
        """Add the rows of ``df`` to ``name`` as one all-or-nothing load.

        Writing the same ``load_id`` again replaces that load, which makes a
        rerun after a stop add nothing twice.
        """
        load_id = load_id or uuid.uuid4().hex
        version = self.current_version(name)
        if version is None:
            version = self._next_version(name)
            base = self.fallback if self.fallback is not None and self._fallback_exists(name) else ""
            self._touch(f"{self.table_dir(name)}/v={version}/{self._own(_COMMITTED)}", base)
        self._write_load(df, name, version, load_id)
        return load_id
