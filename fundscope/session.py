"""Session settings the jobs rely on, and the shared folder for lineage cuts.

On a cluster the session comes from the platform; :func:`tune` only adds the
settings the jobs need for correct and skew-safe plans (adaptive execution,
skew-join splitting) where they are not already set.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the plans are designed around.  Adaptive execution coalesces small
# shuffle partitions, converts joins to broadcast joins only when the measured
# side is small, and splits skewed partitions of the hot funding and product.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def tune(spark: SparkSession) -> SparkSession:
    """Apply :data:`RECOMMENDED_CONF` for keys the session leaves unset."""
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs that cut lineage, export files or keep streaming progress write below
    it.  On a cluster it must name shared storage.  Only a session that leaves
    it unset (a single-machine run) gets a fresh local folder.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        jd = spark.sparkContext._jsc.sc().getCheckpointDir()
        d = jd.get() if jd.isDefined() else None
    if not d and not spark.sparkContext.master.startswith("local"):
        raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
    if not d:
        import tempfile

        d = tempfile.mkdtemp(prefix="fundscope-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", d)
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared checkpoint folder for one run of one job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (the role of ``--py-files``).

    Grouped Arrow functions of the jobs are pickled by reference to their
    module, so executors need the package.  It is zipped once per session
    into the shared checkpoint folder (uploaded through the Hadoop file
    system when that folder is remote) and distributed by Spark.
    """
    import io
    import os
    import zipfile

    conf_key = "spark.fundscope.shipped"
    if spark.conf.get(conf_key, "false") == "true":
        return
    root = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for dirpath, _, files in os.walk(root):
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(dirpath, f)
                    z.write(full, os.path.join("fundscope", os.path.relpath(full, root)))
    target = f"{shared_dir(spark)}/fundscope-{uuid.uuid4().hex[:12]}.zip"
    if target.startswith("file:") or "://" not in target:
        local = target[len("file:"):] if target.startswith("file:") else target
        local = "/" + local.lstrip("/") if target.startswith("file:") else local
        os.makedirs(os.path.dirname(local), exist_ok=True)
        with open(local, "wb") as fh:
            fh.write(buf.getvalue())
    else:
        jvm = spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(target)
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        out = fs.create(path, True)
        out.write(bytearray(buf.getvalue()))
        out.close()
    spark.sparkContext.addPyFile(target)
    spark.conf.set(conf_key, "true")
