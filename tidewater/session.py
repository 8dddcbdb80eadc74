"""Session building and shared work folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job here relies on: adaptive execution for runtime
# re-planning (partition coalescing, skew joins, broadcast when a side turns
# out small), UTC so hour windows and instants print the same everywhere, and
# ANSI mode left on so that bad casts fail loudly unless a try_ form is used.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "tidewater", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the package defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def object_store_conf(endpoint: str, access_key: str, secret_key: str, path_style: bool = True,
                      ssl: bool = False) -> dict[str, str]:
    """Session settings for an S3-compatible object store (pass to :func:`build_session`).

    Credentials are arguments; none are built in.
    """
    return {
        "spark.hadoop.fs.s3a.endpoint": endpoint,
        "spark.hadoop.fs.s3a.access.key": access_key,
        "spark.hadoop.fs.s3a.secret.key": secret_key,
        "spark.hadoop.fs.s3a.path.style.access": str(path_style).lower(),
        "spark.hadoop.fs.s3a.connection.ssl.enabled": str(ssl).lower(),
        "spark.hadoop.fs.s3a.impl": "org.apache.hadoop.fs.s3a.S3AFileSystem",
    }


def lake_layout(bucket: str = "lake", bronze_prefix: str = "bronze", silver_prefix: str = "silver",
                scheme: str = "s3a") -> dict[str, str]:
    """Paths of the order lake: the bronze CSV export and the silver table."""
    root = f"{scheme}://{bucket}"
    return {"bronze_orders": f"{root}/{bronze_prefix}/orders.csv",
            "silver_orders": f"{root}/{silver_prefix}/orders_delta"}


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). When
    neither is set, a local session gets a fresh local folder registered as
    its checkpoint folder; a cluster session fails instead, because a
    machine-local folder is not visible to other executors.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidewater-"))
        base = spark.sparkContext.getCheckpointDir()
    return base.rstrip("/")


def is_local(spark: SparkSession) -> bool:
    """True for a session whose executors all run in the driver's JVM."""
    return spark.sparkContext.master.startswith("local")


def work_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the shared folder, named for its use."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def join_path(folder: str, *parts: str) -> str:
    """Join path parts with '/', for local paths and Hadoop URIs alike."""
    return "/".join([folder.rstrip("/"), *[p.strip("/") for p in parts]])
