"""Small JSON documents that say what a stored table consists of, one per version.

Versions are folders ``v=<n>`` that appear whole, by one rename, and never change. Of two
jobs that publish the same version at once one succeeds; the other learns so and starts again
from the winner's.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession

from stylepulse.sources.snapshots import VERSION_PREFIX, discard, file_system, publish, version_path

_NAME = "manifest.json"


def latest(spark: SparkSession, root: str) -> tuple[int, dict | None]:
    """The newest version's number and content; -1 and None when there is none."""
    fs, hroot, jvm = file_system(spark, root)
    if not fs.exists(hroot):
        return -1, None
    names = [status.getPath().getName() for status in fs.listStatus(hroot)]
    number = max((int(name[len(VERSION_PREFIX):]) for name in names if name.startswith(VERSION_PREFIX)), default=-1)
    if number < 0:
        return -1, None
    stream = fs.open(jvm.org.apache.hadoop.fs.Path(f"{version_path(root, number)}/{_NAME}"))
    try:
        return number, json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def publish_next(spark: SparkSession, root: str, number: int, content: dict) -> bool:
    """Publish ``content`` as version ``number``; False if another job was first."""
    staged = f"{root}/_{uuid.uuid4().hex}"
    fs, _, jvm = file_system(spark, root)
    stream = fs.create(jvm.org.apache.hadoop.fs.Path(f"{staged}/{_NAME}"))
    try:
        stream.write(bytearray(json.dumps(content).encode()))
    finally:
        stream.close()
    moved = publish(spark, staged, version_path(root, number))
    if not moved:
        discard(spark, staged)
    return moved
