"""File and directory operations on any Hadoop-compatible file system."""

from urllib.parse import unquote

from pyspark.sql import SparkSession

COPY_BUFFER_BYTES = 2**20


def resolve(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = resolve(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under ``path``."""
    fs, hadoop_path = resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def is_inside(spark: SparkSession, path: str, directory: str) -> bool:
    """Return whether ``path`` is under ``directory``, comparing fully qualified paths."""
    qualified_path, qualified_dir = (
        fs.makeQualified(hadoop_path).toString()
        for fs, hadoop_path in (
            resolve(spark, unquote(path)),
            resolve(spark, directory),
        )
    )
    return qualified_path.startswith(qualified_dir + "/")


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file, overwriting the target if it exists."""
    source_fs, source_path = resolve(spark, source)
    target_fs, target_path = resolve(spark, target)
    input_stream = source_fs.open(source_path)
    output_stream = target_fs.create(target_path)
    spark._jvm.org.apache.hadoop.io.IOUtils.copyBytes(
        input_stream, output_stream, COPY_BUFFER_BYTES, True
    )


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. The target must not already exist."""
    fs, source_path = resolve(spark, source)
    if exists(spark, target) or not fs.rename(source_path, resolve(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and any missing parent directories."""
    fs, hadoop_path = resolve(spark, path)
    fs.createNewFile(hadoop_path)
