"""Where a job reads its inputs and writes its stage tables."""

from __future__ import annotations

import hashlib
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from dockflow.session import warehouse_root
from dockflow.sources.store import is_complete, params_key, write_table

REUSE_CONF = "dockflow.stages.reuse"


def _code_version() -> str:
    """Hash of the library's source, so stage tables built by other code are never reused."""
    root = Path(__file__).resolve().parents[1]
    h = hashlib.sha1()
    for p in sorted(root.rglob("*.py")):
        h.update(p.relative_to(root).as_posix().encode())
        h.update(p.read_bytes())
    return h.hexdigest()[:12]


CODE_VERSION = _code_version()


class Workspace:
    """Inputs under ``source_dir`` and outputs under the warehouse.

    Outputs of different input folders never mix: each input folder gets its
    own namespace below the warehouse root and the streaming checkpoints.
    """

    def __init__(self, spark: SparkSession, source_dir: str, warehouse: str | None = None):
        self.spark = spark
        self.source_dir = source_dir.rstrip("/")
        tag = hashlib.sha1(self.source_dir.encode()).hexdigest()[:12]
        self.tag = tag
        self.root = f"{(warehouse or warehouse_root(spark)).rstrip('/')}/{tag}"
        # A stream's checkpoint must travel with its sink, so both live here.
        self.streams = f"{self.root}/_stream_checkpoints"
        self.reuse = spark.conf.get(REUSE_CONF, "true").lower() == "true"

    def source_path(self, name: str) -> str:
        return f"{self.source_dir}/{name}.parquet"

    def landed(self, name: str) -> str:
        """Pattern of every file and folder that has landed for a raw input, for streams.

        Landed files never change; new rows come in new files.
        """
        return f"{self.source_dir}/{name}*"

    def table(self, name: str) -> DataFrame:
        """A raw input table."""
        return self.spark.read.parquet(self.source_path(name))

    def path(self, name: str) -> str:
        """Location of a stage table owned by the jobs."""
        return f"{self.root}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.streams}/{name}"

    def has(self, name: str) -> bool:
        return is_complete(self.spark, self.path(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def fingerprint(self, name: str) -> str:
        """Size, file count and modification time of a raw input table."""
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.source_path(name))
        fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        summary = fs.getContentSummary(p)
        # Object stores give folders no lasting time, so the newest file counts.
        newest = max((f.getModificationTime() for f in fs.listStatus(p) if f.isFile()), default=0)
        return f"{summary.getLength()}:{summary.getFileCount()}:{newest}"

    def staged(self, name: str, build, inputs: tuple[str, ...], partition_by: str | None = None) -> DataFrame:
        """An intermediate table, written once per version of its inputs and of the code.

        ``build()`` returns the DataFrame; ``inputs`` names the raw tables it
        depends on. Reading the written table back cuts the lineage, so later
        steps and retried tasks start from Parquet rather than from the raw
        inputs. With ``dockflow.stages.reuse=false`` nothing is written and
        the plan is returned as built.
        """
        if not self.reuse:
            return build()
        key = params_key(stage=name, code=CODE_VERSION, **{t: self.fingerprint(t) for t in inputs})
        base = self.path(f"stages/{name}")
        done = self._complete_versions(base, key)
        if done:
            return self.spark.read.parquet(done[0])
        # Every build writes its own folder, so two runs building the same
        # stage at once never write into each other's files; readers take
        # any completely written copy.
        path = f"{base}/{key}-{uuid.uuid4().hex[:12]}"
        write_table(build(), path, partition_by=partition_by)
        return self.spark.read.parquet(path)

    def _complete_versions(self, base: str, key: str) -> list[str]:
        jvm = self.spark.sparkContext._jvm
        pattern = jvm.org.apache.hadoop.fs.Path(f"{base}/{key}-*")
        fs = pattern.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        found = fs.globStatus(pattern) or []
        paths = sorted(str(st.getPath().toString()) for st in found)
        return [p for p in paths if is_complete(self.spark, p)]
