"""The few Hadoop file-system calls that jobs need, for local disks, HDFS and object stores alike."""

from __future__ import annotations

from pyspark.sql import SparkSession


class FileSystem:
    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        p, fs = self._path(path)
        return bool(fs.exists(p))

    def is_dir(self, path: str) -> bool:
        p, fs = self._path(path)
        return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())

    def list_dirs(self, path: str) -> list[str]:
        """Names of the folders in ``path``; none if it doesn't exist."""
        p, fs = self._path(path)
        return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()) if fs.exists(p) else []

    def list_files(self, path: str) -> list[str]:
        """Data files directly in ``path`` (names starting with '_' or '.' are metadata)."""
        p, fs = self._path(path)
        return sorted(str(s.getPath().toString()) for s in fs.listStatus(p) if s.isFile() and not s.getPath().getName().startswith(("_", ".")))

    def first_line(self, path: str) -> str | None:
        p, fs = self._path(path)
        io = self._jvm.java.io
        stream = fs.open(p)
        codec = self._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(self._conf).getCodec(p)
        if codec is not None:
            stream = codec.createInputStream(stream)
        reader = io.BufferedReader(io.InputStreamReader(stream, "UTF-8"))
        try:
            line = reader.readLine()
        finally:
            reader.close()
        return None if line is None else str(line).lstrip("\ufeff")

    def write_text(self, path: str, text: str) -> None:
        p, fs = self._path(path)
        out = fs.create(p, True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def read_text(self, path: str) -> str | None:
        p, fs = self._path(path)
        if not fs.exists(p):
            return None
        stream = fs.open(p)
        try:
            return str(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()
