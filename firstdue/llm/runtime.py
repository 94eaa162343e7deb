"""Runtime support for the operators: executor setup, scratch space and file access."""

from __future__ import annotations

import io
import os
import re
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import quote
from weakref import WeakSet

from pyarrow import fs
from pyspark import SparkContext
from pyspark.sql import SparkSession

from firstdue.session import settings
from firstdue.sources import files
from firstdue.sources.scratch import ScratchFolder, new_scratch_path, scratch_scope

_PACKAGE_DIR = Path(__file__).parent.parent
_EAGER_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "8m"

_prepared_contexts: WeakSet[SparkContext] = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Make this library importable on the executors and limit the Arrow batch size.

    A Python worker holds several copies of each batch and does not release that memory. A batch
    size already configured on the session is left unchanged.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    sc = spark.sparkContext
    if sc in _prepared_contexts or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(_PACKAGE_DIR.parent)), module.read_bytes()
            )
    path = files.qualify_path(spark, new_scratch_path(spark, "library") + ".zip")
    files.write_bytes(spark, path, buffer.getvalue())
    file_system, hadoop_path = files.resolve_path(spark, path)
    file_system.deleteOnExit(hadoop_path)
    sc.addPyFile(path)
    _prepared_contexts.add(sc)


@contextmanager
def working_space(spark: SparkSession) -> Iterator[ScratchFolder]:
    """Scope a multi-step job's scratch data, keeping only what is stored in the yielded folder.

    Each step's shuffle files are deleted as soon as its result is materialized, so the disk only
    has to fit the largest step rather than all of them.
    """
    prepare_workers(spark)
    result_folder = ScratchFolder(spark)
    with scratch_scope(), settings(spark, _EAGER_SHUFFLE_CLEANUP_CONF):
        yield result_folder


def create_output_dir(spark: SparkSession, path: str) -> str:
    """Create an output directory and return its qualified path. Raise if it contains files."""
    if (files.get_file_stats(spark, path) or {}).get("files"):
        raise FileExistsError(f"{path} already holds files")
    files.make_folder(spark, path)
    return files.qualify_path(spark, path)


def resolve_file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified path to a PyArrow file system and path, for use inside tasks."""
    return fs.FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", path), safe="/:@"))


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError("name the folder of the tokenizer files, or set TOKENIZER_DIR")
    return os.path.join(tokenizer_dir, name)
