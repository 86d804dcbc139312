"""Small file-system helpers over Hadoop's FileSystem API, so paths may be
local, HDFS or object-store URIs alike."""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def finished_writes(spark: SparkSession, folder: str) -> list[str]:
    """The datasets directly below ``folder`` whose writing has been committed, sorted."""
    fs, jpath = _fs_and_path(spark, f"{folder}/*/_SUCCESS")
    return sorted(st.getPath().getParent().toString() for st in fs.globStatus(jpath) or [])


def fingerprint(spark: SparkSession, path: str) -> str:
    """Identity of the files under ``path``: names, sizes and modification times."""
    import hashlib

    fs, jpath = _fs_and_path(spark, path)
    parts = [str(jpath.makeQualified(fs.getUri(), fs.getWorkingDirectory()))]
    if fs.exists(jpath):
        files = fs.listFiles(jpath, True)
        entries = []
        while files.hasNext():
            st = files.next()
            entries.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
        parts.extend(sorted(entries))
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    fs, jpath = _fs_and_path(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files in ``folder``; none if there is no such folder.  Hidden files don't count."""
    return [st.getPath().getName() for st in _entries(spark, folder) if st.isFile()]


def file_sizes(spark: SparkSession, folder: str) -> list[int]:
    """Bytes of each data file in ``folder``."""
    return [st.getLen() for st in _entries(spark, folder) if st.isFile()]


def folder_names(spark: SparkSession, folder: str) -> list[str]:
    return [st.getPath().getName() for st in _entries(spark, folder) if st.isDirectory()]


def _entries(spark: SparkSession, folder: str) -> list:
    fs, jpath = _fs_and_path(spark, folder)
    return [st for st in fs.listStatus(jpath) if st.getPath().getName()[0] not in "._"] if fs.exists(jpath) else []


def read_text_file(spark: SparkSession, path: str) -> str:
    fs, jpath = _fs_and_path(spark, path)
    stream = fs.open(jpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def create_text_file(spark: SparkSession, path: str, text: str) -> bool:
    """Create the file with all its content at once; False if there is one of that name already."""
    jvm = spark.sparkContext._jvm
    folder, name = path.rsplit("/", 1)
    draft = f"{folder}/_{name}.{uuid.uuid4().hex}"
    write_text_file(spark, draft, text)
    source, target = jvm.org.apache.hadoop.fs.Path(draft), jvm.org.apache.hadoop.fs.Path(path)
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(source.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
    try:
        context.rename(source, target, options)
        return True
    except Py4JJavaError as error:
        if "FileAlreadyExistsException" not in str(error.java_exception):
            raise
        context.delete(source, False)
        return False
