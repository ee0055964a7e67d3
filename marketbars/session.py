"""Where jobs keep the tables and checkpoints they write.

Everything goes under the session's `spark.checkpoint.dir`, which on a cluster
names shared storage every executor can reach; nothing is written to a
machine-local temporary folder. Each run takes a fresh folder, so reruns never
collide and nothing has to be deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder configured as `spark.checkpoint.dir` for this session."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        if conf:
            spark.sparkContext.setCheckpointDir(conf)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage reachable by every executor"
        )
    return root.rstrip("/")


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Set a session option for what runs inside, then put it back."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)


@dataclass
class Workspace:
    """A run's own folder and table-name suffix under the checkpoint root."""

    spark: SparkSession
    label: str
    tag: str = field(default_factory=lambda: uuid.uuid4().hex[:10])

    @property
    def root(self) -> str:
        return f"{checkpoint_root(self.spark)}/marketbars/{self.label}-{self.tag}"

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str) -> str:
        return f"{name}_{self.tag}"
