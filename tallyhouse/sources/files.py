"""Access shared storage from Python tasks, where Spark's Hadoop client is unavailable."""

import sys
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark import cloudpickle

# Pickle the task code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow file system and path, mapping ``s3a`` to ``s3``."""
    scheme, _, rest = uri.partition(":")
    slashes = "" if rest.startswith("//") else "//"
    return FileSystem.from_uri(
        f"{scheme.replace('s3a', 's3')}:{slashes}{quote(rest, '/:@')}"
    )
