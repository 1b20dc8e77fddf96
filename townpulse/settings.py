"""Session-level settings the jobs read: where to write, and which secrets to use.

Jobs write their intermediate and published tables under the shared folder the
cluster names in ``spark.checkpoint.dir`` (or ``townpulse.work.dir`` when set),
never a machine-local temporary folder. Secrets come from the session
configuration or an explicit argument; there are no defaults.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_DIR_KEY = "townpulse.work.dir"
HMAC_SECRET_KEY = "townpulse.secret.hmac"
AES_KEY_KEY = "townpulse.secret.aes"
AS_OF_KEY = "townpulse.as_of"


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    return value or None


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job output."""
    base = _conf(spark, WORK_DIR_KEY) or _conf(spark, "spark.checkpoint.dir")
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base and spark.sparkContext.master.startswith("local["):
        # One machine only, so its own folder is shared by all there is.
        base = tempfile.mkdtemp(prefix="townpulse-")
        spark.conf.set(WORK_DIR_KEY, base)
    if not base:
        raise RuntimeError(
            "No shared folder configured: set spark.checkpoint.dir (or townpulse.work.dir)."
        )
    return base


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of one job, under the shared folder."""
    return os.path.join(shared_dir(spark), "townpulse", job, uuid.uuid4().hex)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared folder if nothing else has."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(shared_dir(spark), "townpulse", "checkpoints"))


def hmac_secret(spark: SparkSession, secret: str | None = None) -> str | None:
    return secret or _conf(spark, HMAC_SECRET_KEY)


def aes_key(spark: SparkSession, key: str | bytes | None = None) -> str | bytes | None:
    return key or _conf(spark, AES_KEY_KEY)


def as_of(spark: SparkSession, value: str | None = None) -> str | None:
    return value or _conf(spark, AS_OF_KEY)
