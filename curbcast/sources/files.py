"""File access through the Hadoop FileSystem API, which supports any path Spark can write to."""

import uuid

from pyspark.sql import SparkSession

RETIRED_DIR_NAME = "_retired"


class HadoopDirectory:
    """A directory on any Hadoop file system. Names are relative to it. Only paths this instance created are ever deleted."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._made: set[str] = set()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _locate(self, name: str):
        return self._hadoop_path(self / name)

    def exists(self, name: str) -> bool:
        return self._system.exists(self._locate(name))

    def children(self, name: str = "") -> list[str]:
        if not self._system.isDirectory(self._locate(name)):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._system.listStatus(self._locate(name))
        )

    def size(self, name: str) -> int | None:
        """Return the file size in bytes, or None if the file does not exist."""
        path = self._locate(name)
        return (
            self._system.getFileStatus(path).getLen()
            if self._system.exists(path)
            else None
        )

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a text file by writing a temporary file and renaming it. Never overwrite an existing file."""
        temp_path = self._locate(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._system.rename(temp_path, self._locate(name)):
            raise FileExistsError(f"Another writer has already created {self / name}")
        self._made.add(name)

    def new_subfolder(self, parent: str) -> str:
        """Return a unique subdirectory name under `parent`. Anything written there counts as created by this instance."""
        name = f"{parent}/{uuid.uuid4().hex}"
        self._made.add(name)
        return name

    def move(self, name: str, target: str) -> None:
        if not self._system.rename(self._locate(name), self._locate(target)):
            raise OSError(f"Could not move {self / name} to {self / target}")
        path_parts = name.split("/")
        if any(
            "/".join(path_parts[: depth + 1]) in self._made
            for depth in range(len(path_parts))
        ):
            self._made.add(target)

    def retire(self, name: str) -> None:
        """Delete or archive a file or directory so that readers no longer see it.

        Paths created by this instance are deleted. Anything else is moved under `_retired`, which Spark and Hive
        ignore, and its files get a `.retired` suffix so that they match no reader's file extension.
        """
        if name in self._made:
            self._made.remove(name)
            self._system.delete(self._locate(name), True)
            return
        retired_name = f"{RETIRED_DIR_NAME}/{name.replace('/', '-')}-{uuid.uuid4().hex[:8]}.retired"
        self._system.mkdirs(self._locate(RETIRED_DIR_NAME))
        self.move(name, retired_name)
        self._mark_contents_retired(retired_name)

    def _mark_contents_retired(self, name: str) -> None:
        for child in self.children(name):
            self.move(f"{name}/{child}", f"{name}/{child}.retired")
            self._mark_contents_retired(f"{name}/{child}.retired")
