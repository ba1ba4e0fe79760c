"""Session helpers: where the library keeps the tables it writes.

Written tables and checkpoints go under the shared folder the cluster names in
``spark.checkpoint.dir``. Only a local session without that setting (tests, a
laptop) gets a fresh folder of its own, so nothing ever lands on a machine-local
disk of a cluster node.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

LAKE_CONF = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, making sure ``DataFrame.checkpoint`` can use it."""
    root = spark.conf.get(LAKE_CONF, None)
    sc = spark.sparkContext
    if not root:
        current = sc.getCheckpointDir()
        if current:
            root = os.path.dirname(current.rstrip("/"))
        elif _is_local(spark):
            root = tempfile.mkdtemp(prefix="aerolake-")
            spark.conf.set(LAKE_CONF, root)
        else:
            raise RuntimeError(
                f"set {LAKE_CONF} to a folder on shared storage; "
                "aerolake writes its tables and checkpoints there"
            )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared root for one run of a job."""
    return f"{checkpoint_root(spark).rstrip('/')}/aerolake/{name}-{uuid.uuid4().hex[:12]}"


def local_session(app: str = "aerolake", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured the way the library expects (tests, command line)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
