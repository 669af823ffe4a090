"""Tables that change in one atomic step.

A table is a folder of immutable parts and of numbered version files that list
the parts in force.  A change writes its part first and then adds the next
version; until that single rename, readers see the table as it was, and a run
that stops earlier leaves nothing but an unused part.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

_VERSIONS = "_versions"


def _folder(spark: SparkSession, path: str):
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{_VERSIONS}")
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()), folder


def _latest(fs, folder) -> int:
    """Number of the newest version, 0 if there is none."""
    files = fs.listStatus(folder) if fs.exists(folder) else []
    return max((int(f.getPath().getName()) for f in files if f.getPath().getName().isdecimal()), default=0)


def new_part(path: str) -> str:
    """A folder for new data; it counts once a version lists it."""
    return f"{path.rstrip('/')}/part-{uuid.uuid4().hex}"


def current_parts(spark: SparkSession, path: str) -> list[str]:
    """Folders of the table's newest version, oldest first."""
    fs, folder = _folder(spark, path)
    number = _latest(fs, folder)
    if not number:
        return []
    lines = spark.read.text(f"{path.rstrip('/')}/{_VERSIONS}/{number}").collect()
    return [f"{path.rstrip('/')}/{line.value}" for line in lines]


def commit(spark: SparkSession, path: str, parts: list[str]) -> None:
    """Make ``parts`` the table; fails if another change came first."""
    fs, folder = _folder(spark, path)
    make = spark._jvm.org.apache.hadoop.fs.Path
    draft, target = make(folder, f".{uuid.uuid4().hex}"), make(folder, str(_latest(fs, folder) + 1))
    out = fs.create(draft)
    out.write("\n".join(p.rsplit("/", 1)[1] for p in parts).encode())
    out.close()
    if fs.exists(target) or not fs.rename(draft, target):
        raise RuntimeError(f"{path} was changed by another run")
