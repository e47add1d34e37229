"""Output folder utilities built on Spark's Hadoop FileSystem client."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

SUCCESS_MARKER = "_SUCCESS"


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def require_absent(spark: SparkSession, *paths: str, unless: bool = False) -> None:
    """Fail fast if an output path already exists, before any expensive computation."""
    for path in paths:
        if not unless and exists(spark, path):
            raise FileExistsError(
                f"{path} already exists; ask to overwrite it or choose another"
            )


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder if it does not exist."""
    file_system, hadoop_path = resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)


def get_folder_size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files in a folder."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def mark_finished(
    spark: SparkSession, folder: str, marker_name: str = SUCCESS_MARKER
) -> None:
    """Create an empty marker file, by default Spark's ``_SUCCESS`` marker for a completed write."""
    file_system, marker_path = resolve_path(spark, f"{folder}/{marker_name}")
    file_system.create(marker_path, False).close()


def list_subfolders_with(spark: SparkSession, folder: str, entry: str) -> list[str]:
    """Return the sorted names of subfolders that contain a file or folder named ``entry``."""
    file_system, pattern = resolve_path(spark, f"{folder}/*/{entry}")
    matches = file_system.globStatus(pattern) or []
    return sorted(match.getPath().getParent().getName() for match in matches)


def list_finished_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of subfolders that contain a ``_SUCCESS`` marker."""
    return list_subfolders_with(spark, folder, SUCCESS_MARKER)


def create_writer(df: DataFrame, overwrite: bool = False) -> DataFrameWriter:
    """Create a writer that adds ``_SUCCESS`` and fails on existing output unless overwriting."""
    return df.write.mode("overwrite" if overwrite else "errorifexists").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )
