"""Saving and loading fitted models.

Spark ML models use their own writers. Models of this package that are plain
tables of parameters (encoders, scalers, centroids, coefficient rows, tree
ensembles of the isolation forest) are saved as Parquet and read back the same
way, so a later job can score new data without refitting.
"""

from __future__ import annotations

from pyspark.ml.util import MLReadable, MLWritable
from pyspark.sql import DataFrame, SparkSession


def save_model(model, path: str) -> None:
    """Persist a Spark ML model/pipeline, or a parameter table (DataFrame)."""
    if isinstance(model, DataFrame):
        model.write.mode("overwrite").parquet(path)
    elif isinstance(model, MLWritable):
        model.write().overwrite().save(path)
    else:
        raise TypeError(f"cannot save {type(model).__name__}")


def load_model(spark: SparkSession, path: str, cls: type | None = None):
    """Load what ``save_model`` wrote: an ML model of class ``cls`` or a parameter table."""
    if cls is None:
        return spark.read.parquet(path)
    if not issubclass(cls, MLReadable):
        raise TypeError(f"{cls.__name__} is not loadable")
    return cls.load(path)


def fingerprint(spark: SparkSession, paths) -> str:
    """Identity of input files (path, size, modification time) through the Hadoop file system API."""
    import hashlib
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for p in paths:
        path = jvm.org.apache.hadoop.fs.Path(p)
        fs = path.getFileSystem(conf)
        for status in fs.listStatus(path):
            parts.append(f"{status.getPath().toString()}:{status.getLen()}:{status.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(parts)).encode()).hexdigest()[:16]


def stored_model(spark: SparkSession, name: str, key: str | None, fit, save, load):
    """Load the model saved under ``name``/``key`` in this application's store, or fit and save it.

    ``key`` must identify the inputs and parameters completely (see
    ``fingerprint``); jobs of one application that consume another job's
    fitted model then read it instead of refitting. The store is scoped to the
    Spark application, so a new run (possibly with newer code) fits afresh.
    Without a key the model is fitted and not stored, since no other job could find it.
    """
    if key is None:
        return fit()
    from ledgerml.session import work_root
    app = spark.sparkContext.applicationId
    path = f"{work_root(spark)}/model-store/{app}/{name}-{key}"
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(f"{path}/_COMPLETE")
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath):
        return load(path)
    model = fit()
    save(model, path)
    fs.create(hpath).close()
    return model
