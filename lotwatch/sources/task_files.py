"""Write files with exact names and contents from executor tasks, which Spark's built-in writers cannot do."""

import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs

from lotwatch.cluster import register_pickle_by_value

register_pickle_by_value(__name__)

Batches = Iterator[pa.RecordBatch]


def write_new_files(batches: Batches, root_uri: str) -> Batches:
    """Write each ``body`` to ``<root>/<folder>/<name>``, skipping files that already exist.

    Each file is written to a temporary path and renamed once complete, so task retries are idempotent
    and a stream watching the directory never sees a partial file.
    """
    filesystem, root = resolve_uri(root_uri)
    for batch in batches:
        for row in batch.to_pylist():
            target_dir = f"{root}/{row['folder']}"
            if not filesystem.get_file_info(f"{target_dir}/{row['name']}").is_file:
                temp_path = f"{target_dir}/.{uuid.uuid4().hex}"
                with filesystem.open_output_stream(temp_path) as stream:
                    stream.write(row["body"])
                filesystem.move(temp_path, f"{target_dir}/{row['name']}")
        yield batch.select(["name"])


def resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and a path."""
    # Arrow uses the s3 scheme for Amazon S3, whereas Hadoop uses s3a.
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
