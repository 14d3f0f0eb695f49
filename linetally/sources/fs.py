"""Small file-system steps through Hadoop's FileSystem API.

Jobs use these to refuse an existing output folder, and to publish a
finished output with one rename, which is atomic on HDFS and on local disks.
Everything goes through the session's Hadoop configuration, so any URI
scheme the cluster supports works.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists at ``path``."""
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def mkdirs(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents; an existing folder is left as is."""
    fs, jpath = _fs_and_path(spark, path)
    fs.mkdirs(jpath)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, replacing nothing: fails if it exists."""
    fs, jpath = _fs_and_path(spark, path)
    fs.create(jpath, False).close()


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move ``src`` to ``dst``; refuses when ``dst`` already exists.

    The file system itself refuses an existing ``dst``, so of two writers that
    publish the same folder at once, one gets the error.
    """
    sc = spark.sparkContext
    hadoop = sc._jvm.org.apache.hadoop.fs
    _, jsrc = _fs_and_path(spark, src)
    fs, jdst = _fs_and_path(spark, dst)
    if fs.exists(jdst):
        raise FileExistsError(dst)
    context = hadoop.FileContext.getFileContext(fs.getUri(), sc._jsc.hadoopConfiguration())
    try:
        context.rename(jsrc, jdst, sc._gateway.new_array(hadoop.Options.Rename, 0))
    except Py4JJavaError as error:
        if "FileAlreadyExistsException" in str(error.java_exception):
            raise FileExistsError(dst) from error
        raise OSError(f"could not rename {src} to {dst}") from error


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside a folder, or [] if it is absent."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(jpath))


def parent_and_name(path: str) -> tuple[str, str]:
    """Split a path into its parent folder and its last name."""
    trimmed = path.rstrip("/")
    cut = trimmed.rfind("/")
    if cut < 0:
        return ".", trimmed
    return trimmed[:cut] or "/", trimmed[cut + 1:]


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created itself in the current run.

    Only for private staging folders; never call it on a path that came from
    an argument, a setting or the data.
    """
    fs, jpath = _fs_and_path(spark, path)
    fs.delete(jpath, True)
